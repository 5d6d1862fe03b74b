"""shiftlens: measure how shares of a total move between two periods across a
state and county hierarchy, built on Spark DataFrames.

The first use is county-level presidential election returns: clean raw
returns, reconcile places that report one total with places that report per
voting mode, compute party share, shift and turnout change by state and
county, and produce regional figures, rankings, trend lines and drill-down
summaries.  Every operator is a plain ``DataFrame -> DataFrame`` function.
"""

from shiftlens.spec import TrendSpec, DEFAULT_SPEC

__all__ = ["TrendSpec", "DEFAULT_SPEC"]
