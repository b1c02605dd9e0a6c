"""Text-cleaning expressions in plain SQL (DuckDB dialect), used by the SQL
statements that state what the reports return."""

# White space as the cleaning rules mean it: ASCII white space, vertical tab,
# next-line and every Unicode separator (e.g. the no-break space).
SPACE_CLASS = r"[\s\v\x{85}\p{Z}]"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g')"


def clean_upper(col: str) -> str:
    return f"NULLIF(upper({strip(col)}), '')"


def clean_lower(col: str) -> str:
    return f"NULLIF(lower({strip(col)}), '')"


def clean_text(col: str) -> str:
    return f"NULLIF({strip(col)}, '')"


# The current record of each customer: greatest updated_at, then smallest
# name, then smallest email, NULLs last, remaining columns settling exact ties.
LATEST_CUSTOMERS = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
        name ASC NULLS LAST, email ASC NULLS LAST, customer_code ASC NULLS LAST,
        phone ASC NULLS LAST, age ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
        country ASC NULLS LAST, signup_date ASC NULLS LAST) AS rn
    FROM shop_customers) WHERE rn = 1)
"""
