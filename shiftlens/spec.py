"""What the trend rules hard-code, gathered in one frozen value.

The defaults give the standard state and county trend reports: 2016
against 2020, Democratic and Republican shares, the Democratic share as the
required one, ``TOTAL`` as the marker of an all-mode row, and the District of
Columbia left out of the reports (but kept in the marts).
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TrendSpec:
    from_year: int = 2016
    to_year: int = 2020
    # Tracked parties as (party value, column prefix); the first is the lead party
    # whose share must exist in both years for a row to be reported.
    parties: tuple[tuple[str, str], ...] = (("DEMOCRAT", "dem"), ("REPUBLICAN", "rep"))
    total_mode: str = "TOTAL"
    # States kept in the marts but left out of every report.
    excluded_states: tuple[str, ...] = ("DISTRICT OF COLUMBIA",)
    # Name of the selection that holds every report row.
    all_states_label: str = "All States"
    # The four regions that partition the country (the swing group overlaps them).
    named_regions: tuple[str, ...] = ("Northeast", "Midwest", "South", "West")
    # Election years for the every-cycle trends, in order.
    cycle_years: tuple[int, ...] = (2000, 2004, 2008, 2012, 2016, 2020, 2024)

    @property
    def years(self) -> tuple[int, int]:
        return (self.from_year, self.to_year)

    @property
    def party_values(self) -> list[str]:
        return [p for p, _ in self.parties]

    @property
    def lead_prefix(self) -> str:
        return self.parties[0][1]

    def with_years(self, from_year: int, to_year: int) -> "TrendSpec":
        return replace(self, from_year=from_year, to_year=to_year)

    def cycle_pairs(self) -> list[tuple[int, int]]:
        ys = list(self.cycle_years)
        return list(zip(ys[:-1], ys[1:]))


DEFAULT_SPEC = TrendSpec()
