"""SQL that restates jobs on staging, data quality and amendments.

Each constant is one query over the stored tables, registered as views under
their own names, in DuckDB's dialect; tests compare the jobs with it.  Shares
are rounded in integer arithmetic, halves away from zero, and every sort states
its NULL order.
"""

from __future__ import annotations


def pct(votes: str, total: str) -> str:
    """Exact ``round(votes * 100 / total, 2)``, halves away from zero."""
    return (
        f"(CAST(sign({votes}) * sign({total}) * ((20000 * abs({votes}) + abs({total})) // (2 * abs({total}))) AS DOUBLE) / 100)"
    )


STAGED = f"""staged AS (
  SELECT year, state, state_po, county_name, candidate, party, mode, candidatevotes, totalvotes,
         {pct('candidatevotes', 'totalvotes')} AS vote_share_pct
  FROM county_returns
  WHERE candidatevotes IS NOT NULL AND totalvotes > 0
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# ---------------------------------------------------------------- staging and quality

STAGE_RETURNS_SQL = _with(STAGED) + "SELECT * FROM staged"

QUARANTINE_INVALID_RETURNS_SQL = """
SELECT year, state, state_po, county_name, county_fips, office, candidate, party, candidatevotes, totalvotes,
       version, mode,
       CASE WHEN candidatevotes IS NULL THEN 'NULL_CANDIDATEVOTES' ELSE 'BAD_TOTALVOTES' END AS reason
FROM county_returns WHERE NOT (candidatevotes IS NOT NULL AND coalesce(totalvotes > 0, false))
"""

RETURNS_VALIDATION_REPORT_SQL = """
SELECT year, state, CAST(count(*) AS BIGINT) AS rows_read,
  CAST(count(*) - count_if(candidatevotes IS NULL)
       - count_if(candidatevotes IS NOT NULL AND NOT coalesce(totalvotes > 0, false)) AS BIGINT) AS rows_kept,
  CAST(count_if(candidatevotes IS NULL) AS BIGINT) AS null_votes,
  CAST(count_if(candidatevotes IS NOT NULL AND NOT coalesce(totalvotes > 0, false)) AS BIGINT) AS bad_total
FROM county_returns GROUP BY year, state
"""

DUPLICATE_RETURN_ROWS_SQL = """
SELECT year, state, state_po, county_name, county_fips, office, candidate, party, candidatevotes, totalvotes,
       version, mode, CAST(count(*) AS BIGINT) AS copies
FROM county_returns
GROUP BY year, state, state_po, county_name, county_fips, office, candidate, party, candidatevotes, totalvotes,
         version, mode
HAVING count(*) > 1
"""

INCONSISTENT_COUNTY_TOTALS_SQL = """
SELECT year, state, county_name, min(totalvotes) AS min_total, max(totalvotes) AS max_total,
       CAST(count(DISTINCT totalvotes) AS BIGINT) AS distinct_totals, CAST(count(*) AS BIGINT) AS rows
FROM county_returns WHERE totalvotes IS NOT NULL
GROUP BY year, state, county_name HAVING count(DISTINCT totalvotes) > 1
"""


def _patterns(keys: str) -> str:
    return _with(STAGED) + f"""
SELECT {keys},
  CASE WHEN count_if(mode != 'TOTAL') = 0 THEN 'TOTAL' WHEN count_if(mode = 'TOTAL') = 0 THEN 'MODES' ELSE 'BOTH' END AS pattern,
  CAST(count_if(mode = 'TOTAL') AS BIGINT) AS total_rows, CAST(count_if(mode != 'TOTAL') AS BIGINT) AS mode_rows
FROM staged WHERE mode IS NOT NULL GROUP BY {keys}
"""


STATE_REPORTING_PATTERNS_SQL = _patterns("state, year")
COUNTY_REPORTING_PATTERNS_SQL = _patterns("state, county_name, year")

REPORTING_COVERAGE_SQL = _with(STAGED) + """
SELECT state, CAST(count(DISTINCT year) AS BIGINT) AS years_with_total
FROM staged WHERE year IN (2016, 2020) AND mode = 'TOTAL' AND state IS NOT NULL
GROUP BY state HAVING count(DISTINCT year) = 1
"""

IGNORED_BREAKDOWN_COUNTIES_SQL = _with(STAGED) + """
, cov AS (
  SELECT state FROM staged WHERE year IN (2016, 2020) AND mode = 'TOTAL' AND state IS NOT NULL
  GROUP BY state HAVING count(DISTINCT year) = 1
), cty AS (
  SELECT year, state, county_name, CAST(count(*) AS BIGINT) AS mode_rows, count_if(mode = 'TOTAL') AS total_rows
  FROM staged WHERE year IN (2016, 2020) AND mode IS NOT NULL GROUP BY year, state, county_name
), st AS (
  SELECT year, state, bool_or(mode = 'TOTAL') AS state_has_total
  FROM staged WHERE year IN (2016, 2020) AND mode IS NOT NULL GROUP BY year, state
)
SELECT c.year, c.state, c.county_name, c.mode_rows, s.state_has_total
FROM cty c JOIN st s ON c.year = s.year AND c.state IS NOT DISTINCT FROM s.state
WHERE c.total_rows = 0 AND NOT EXISTS (SELECT 1 FROM cov WHERE cov.state = c.state)
"""

# ---------------------------------------------------------------- reconciliation and marts


STORE_RETURNS_BY_YEAR_SQL = _with(STAGED) + """
SELECT year, CAST(count(*) AS BIGINT) AS row_count FROM staged GROUP BY year
"""


# ---------------------------------------------------------------- state overview


MODE_SHARE_OF_VOTES_SQL = _with(STAGED) + f""",
per_mode AS (
  SELECT state, year, mode, CAST(sum(candidatevotes) AS BIGINT) AS votes
  FROM staged WHERE upper(trim(mode)) <> 'TOTAL' GROUP BY state, year, mode
), totals AS (SELECT state, year, sum(votes) AS all_votes FROM per_mode GROUP BY state, year)
SELECT p.state, p.year, p.mode, p.votes,
       CASE WHEN t.all_votes <> 0 THEN {pct('p.votes', 't.all_votes')} END AS share_pct
FROM per_mode p JOIN totals t ON p.state IS NOT DISTINCT FROM t.state AND p.year IS NOT DISTINCT FROM t.year
"""

# ---------------------------------------------------------------- amendments

ROW_KEY = "year, state, state_po, county_name, candidate, party, mode"


def _key_match(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in ROW_KEY.split(", "))


WINNERS_CTE = f"""feed AS (SELECT DISTINCT * FROM return_amendments),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {ROW_KEY} ORDER BY amended_at DESC, amendment_id DESC) AS rn FROM feed
  ) WHERE rn = 1
)"""

MERGED_CTE = f"""merged AS (
  SELECT b.year, b.state, b.state_po, b.county_name, b.county_fips, b.candidate, b.party, b.mode,
         b.candidatevotes, b.totalvotes
  FROM county_returns b WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE {_key_match('w', 'b')})
  UNION ALL
  SELECT year, state, state_po, county_name, county_fips, candidate, party, mode, candidatevotes, totalvotes
  FROM winners WHERE action = 'UPSERT'
)"""

LATEST_RETURN_AMENDMENTS_SQL = _with(WINNERS_CTE) + f"""
SELECT {ROW_KEY}, amendment_id, action, county_fips, candidatevotes, totalvotes, amended_at FROM winners
"""

APPLY_RETURN_AMENDMENTS_SQL = _with(WINNERS_CTE, MERGED_CTE) + "SELECT * FROM merged"

AMENDMENT_CHANGES_SQL = _with(WINNERS_CTE) + f""",
hits AS (
  SELECT w.amendment_id, count(b.present) AS base_rows, sum(b.candidatevotes) AS old_votes
  FROM winners w LEFT JOIN (SELECT *, TRUE AS present FROM county_returns) b ON {_key_match('w', 'b')}
  GROUP BY w.amendment_id
)
SELECT w.amendment_id, w.year, w.state, w.state_po, w.county_name, w.candidate, w.party, w.mode,
  CASE WHEN w.action = 'UPSERT' AND h.base_rows = 0 THEN 'INSERT' WHEN w.action = 'UPSERT' THEN 'UPDATE'
       WHEN h.base_rows > 0 THEN 'DELETE' ELSE 'NOOP' END AS change,
  CAST(h.base_rows AS BIGINT) AS base_rows, CAST(h.old_votes AS BIGINT) AS old_votes, w.candidatevotes AS new_votes
FROM winners w JOIN hits h ON w.amendment_id = h.amendment_id
"""


LATE_AMENDMENTS_SQL = """
WITH feed AS (SELECT DISTINCT amendment_id, amended_at, received_at FROM return_amendments),
marked AS (
  SELECT *, max(amended_at) OVER (ORDER BY received_at, amendment_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 DAY AS watermark
  FROM feed
)
SELECT amendment_id, amended_at, received_at, watermark FROM marked WHERE amended_at < watermark
"""


def all_queries() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        "stage_returns": STAGE_RETURNS_SQL,
        "quarantine_invalid_returns": QUARANTINE_INVALID_RETURNS_SQL,
        "returns_validation_report": RETURNS_VALIDATION_REPORT_SQL,
        "duplicate_return_rows": DUPLICATE_RETURN_ROWS_SQL,
        "inconsistent_county_totals": INCONSISTENT_COUNTY_TOTALS_SQL,
        "state_reporting_patterns": STATE_REPORTING_PATTERNS_SQL,
        "county_reporting_patterns": COUNTY_REPORTING_PATTERNS_SQL,
        "ignored_breakdown_counties": IGNORED_BREAKDOWN_COUNTIES_SQL,
        "store_returns_by_year": STORE_RETURNS_BY_YEAR_SQL,
        "reporting_coverage": REPORTING_COVERAGE_SQL,
        "mode_share_of_votes": MODE_SHARE_OF_VOTES_SQL,
        "latest_return_amendments": LATEST_RETURN_AMENDMENTS_SQL,
        "apply_return_amendments": APPLY_RETURN_AMENDMENTS_SQL,
        "amendment_changes": AMENDMENT_CHANGES_SQL,
        "late_amendments": LATE_AMENDMENTS_SQL,
        "stream_amendment_upsert": APPLY_RETURN_AMENDMENTS_SQL,
    }
