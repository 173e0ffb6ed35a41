"""Building blocks of the DuckDB statements that restate the jobs' results.

The statements run over views named like the input tables. They are written
independently of the Spark plans and serve as the tests' second opinion.
"""

from __future__ import annotations

# White space as the jobs trim it: Unicode spaces and separators plus the ASCII
# control separators.
_WS = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def has_text_sql(expr: str) -> str:
    return f"coalesce(regexp_matches({expr}, '[^\\s\\p{{Z}}\\x0b\\x1c-\\x1f\\x85]'), false)"


def period_sql(name: str, lenient: bool = False) -> tuple[str, str]:
    if lenient:
        # DuckDB has no look-around; a consumed non-digit (or the string edge) on each side
        # finds the same first match.
        year_re, quarter_re = "(?:^|[^0-9])(20[0-9]{2})(?:[^0-9]|$)", "(?:^|[^0-9])([1-4])[-_ ]?[tT]"
    else:
        year_re, quarter_re = "(20[0-9]{2})", "([1-4])[tT]"
    found = f"(regexp_matches({name}, '{year_re}') AND regexp_matches({name}, '{quarter_re}'))"
    year = f"CASE WHEN {found} THEN CAST(regexp_extract({name}, '{year_re}', 1) AS INTEGER) END"
    quarter = f"CASE WHEN {found} THEN CAST(regexp_extract({name}, '{quarter_re}', 1) AS INTEGER) END"
    return year, quarter


def amount_sql(text: str) -> str:
    cleaned = f"replace(replace({trim_sql(text)}, '.', ''), ',', '.')"
    return (
        f"CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({cleaned} AS DECIMAL(18,2)) END"
    )


def _check_digit_sql(digits: str, count: int) -> str:
    terms = " + ".join(
        f"CAST(substr({digits}, {i + 1}, 1) AS INTEGER) * {2 + (count - 1 - i) % 8}" for i in range(count)
    )
    return f"(CASE WHEN ({terms}) % 11 < 2 THEN 0 ELSE 11 - ({terms}) % 11 END)"


def tax_problem_sql(tax_id: str) -> str:
    d = f"regexp_replace({tax_id}, '[^0-9]', '', 'g')"
    return (
        f"CASE WHEN {tax_id} IS NULL THEN 'null' "
        f"WHEN length({d}) <> 14 THEN 'wrong_length' "
        f"WHEN {d} = repeat(substr({d}, 1, 1), 14) THEN 'repeated_digit' "
        f"WHEN CAST(substr({d}, 13, 1) AS INTEGER) <> {_check_digit_sql(d, 12)} "
        f"OR CAST(substr({d}, 14, 1) AS INTEGER) <> {_check_digit_sql(d, 13)} THEN 'check_digit' END"
    )


def expense_lines_cte(lenient: bool = False) -> str:
    year, quarter = period_sql("archive", lenient)
    return f"""
expense_lines AS (
  SELECT archive, row_no, {trim_sql('reg_ans')} AS entity_id,
         {year} AS year, {quarter} AS quarter, {amount_sql('amount_text')} AS amount
  FROM ledger_lines
  WHERE {year} IS NOT NULL AND regexp_matches(description, 'EVENTO|SINISTRO', 'i')
)"""


# Expense lines, registry master and consolidated table, as named CTEs.
EXPENSE_LINES_CTE = expense_lines_cte()

REGISTRY_LINES_CTE = f"""
registry_lines AS (
  SELECT {trim_sql('entity_id')} AS entity_id, tax_id, legal_name, category, state,
         'active' AS source, 1 AS file_rank, row_no FROM operators_active
  UNION ALL
  SELECT {trim_sql('entity_id')}, tax_id, legal_name, category, state,
         'cancelled', 2, row_no FROM operators_cancelled
)"""

MASTER_CTE = f"""{REGISTRY_LINES_CTE},
master AS (
  SELECT entity_id, tax_id, legal_name, category, state, source FROM registry_lines
  WHERE entity_id IS NOT NULL AND entity_id <> ''
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY file_rank, row_no) = 1
)"""

CONSOLIDATED_REST = f"""{MASTER_CTE},
sums AS (
  SELECT entity_id, year, quarter, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
  FROM expense_lines WHERE amount <> 0 GROUP BY entity_id, year, quarter
),
enriched AS (
  SELECT s.entity_id, coalesce(m.tax_id, 'NAO_ENCONTRADO') AS tax_id,
         coalesce(m.legal_name, 'OPERADORA_NAO_IDENTIFICADA') AS legal_name,
         coalesce(m.category, 'DESCONHECIDA') AS category, coalesce(m.state, 'XX') AS state,
         s.year, s.quarter, s.amount
  FROM sums s LEFT JOIN master m ON s.entity_id = m.entity_id
),
consolidated AS (
  SELECT *, {tax_problem_sql('tax_id')} IS NULL AS tax_id_ok,
         {has_text_sql('legal_name')} AS name_ok, coalesce(amount > 0, false) AS amount_ok
  FROM enriched
),
flagged AS (
  SELECT entity_id, tax_id, legal_name, category, state, year, quarter, amount,
         tax_id_ok, name_ok, amount_ok, tax_id_ok AND name_ok AND amount_ok AS conforming
  FROM consolidated
)"""

CONSOLIDATED_CTE = f"{EXPENSE_LINES_CTE},{CONSOLIDATED_REST}"
LENIENT_CONSOLIDATED_CTE = f"{expense_lines_cte(lenient=True)},{CONSOLIDATED_REST}"

# Star-schema views: the dimension (digit keys as int) and the matched fact rows.
STAR_CTE = f"""{CONSOLIDATED_CTE},
dim AS (
  SELECT entity_id AS entity_key, CAST(entity_id AS INTEGER) AS entity_id, tax_id, legal_name, category, state
  FROM master WHERE regexp_full_match(entity_id, '[0-9]{{1,9}}')
),
fact AS (
  SELECT d.entity_id, f.year, f.quarter, f.amount, d.legal_name, d.state
  FROM flagged f JOIN dim d ON f.entity_id = d.entity_key
)"""


def with_consolidated(select: str) -> str:
    return f"WITH {CONSOLIDATED_CTE}\n{select}"


def with_star(select: str) -> str:
    return f"WITH {STAR_CTE}\n{select}"
