"""Reference SQL (DuckDB dialect) for the layoff queries.

Each constant is a complete query over the raw tables registered as views
under their names (``layoff_events`` ...).  The tests run it in DuckDB and
compare the result with the Spark job of the same name.  DuckDB has no
ICU primary-strength collation, so the SQL folds text with
``lower(strip_accents(x))``; that equals the Spark collation on names made of
Latin letters with simple accents, which is what the test tables hold.
Ratios are rounded with integer arithmetic, because DuckDB divides decimals
in floating point.
"""

from __future__ import annotations

from itertools import combinations


def _k(c: str) -> str:
    """Case- and accent-folded comparison key of a text column."""
    return f"lower(strip_accents({c}))"


_COLS = "company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions"
_TEXT = ["company", "location", "industry", "percentage_laid_off", "date", "stage", "country"]
_NINE = ["company", "location", "industry", "total_laid_off", "percentage_laid_off", "date", "stage", "country",
         "funds_raised_millions"]
_NINE_KEY = ", ".join(_k(c) if c in _TEXT else c for c in _NINE)
_EIGHT_KEY = ", ".join(_k(c) if c in _TEXT else c for c in _NINE if c != "date")
_BINARY_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _NINE)
_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
_PCT = ("CASE WHEN regexp_full_match({c}, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *') "
        "THEN TRY_CAST(trim({c}) AS DECIMAL(5,4)) END")


def parse_date_sql(c: str) -> str:
    return _DATE.format(c=c)


def parse_pct_sql(c: str) -> str:
    return _PCT.format(c=c)


def _clean_ctes(dedup_key: str, order: str) -> str:
    return f"""
s1 AS (
  SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY {dedup_key} ORDER BY {order}) AS rn FROM layoff_events
  ) WHERE rn = 1
),
s2 AS (SELECT trim(company, ' ') AS company, location, industry, total_laid_off, percentage_laid_off, date, stage,
              country, funds_raised_millions FROM s1),
s4 AS (SELECT company, location,
              CASE WHEN {_k('industry')} LIKE 'crypto%' THEN 'Crypto' ELSE industry END AS industry,
              total_laid_off, percentage_laid_off, date, stage, rtrim(country, '.') AS country,
              funds_raised_millions FROM s2),
s6 AS (SELECT company, location, nullif(industry, '') AS industry, total_laid_off, percentage_laid_off,
              {parse_date_sql('date')} AS date, stage, country, funds_raised_millions FROM s4),
donors AS (SELECT {_k('company')} AS k, min(industry) AS donor FROM s6
           WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY 1),
s7 AS (SELECT s6.company, location, coalesce(industry, donors.donor) AS industry, total_laid_off,
              percentage_laid_off, date, stage, country, funds_raised_millions
       FROM s6 LEFT JOIN donors ON {_k('s6.company')} = donors.k),
s8 AS (SELECT * FROM s7 WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL),
clean AS (SELECT company, location, industry, total_laid_off, {parse_pct_sql('percentage_laid_off')}
                 AS percentage_laid_off, date, stage, country, funds_raised_millions FROM s8)"""


CLEAN_CTES = _clean_ctes(_NINE_KEY, _BINARY_ORDER)
CLEAN_AS_WRITTEN_CTES = _clean_ctes(
    _EIGHT_KEY, f"{parse_date_sql('date')} ASC NULLS FIRST, {_BINARY_ORDER}"
)


def _with_clean(body: str) -> str:
    return f"WITH {CLEAN_CTES}\n{body}"


def _round_div(num: str, den: str, places: int) -> str:
    """Exact num / den (num an integer, den > 0) rounded half away from zero."""
    q = f"((2 * {10**places} * abs(CAST({num} AS HUGEINT)) + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT)))"
    return f"CAST(sign({num}) * {q} AS DECIMAL(38,0)) * CAST({10.0 ** -places:.{places}f} AS DECIMAL(18,{places}))"


def ratio_sql(num: str, den: str, places: int, typ: str) -> str:
    return f"CAST({_round_div(num, den, places)} AS {typ})"


CLEAN_LAYOFFS_SQL = _with_clean("SELECT * FROM clean")

CLEAN_LAYOFFS_AS_WRITTEN_SQL = f"WITH {CLEAN_AS_WRITTEN_CTES}\nSELECT * FROM clean"

NUMBERED_STAGING_SQL = f"""
SELECT {_COLS}, CAST(row_number() OVER (PARTITION BY {_NINE_KEY} ORDER BY {_BINARY_ORDER}) AS INTEGER) AS row_num
FROM layoff_events"""

FIND_DUPLICATES_SQL = f"SELECT * FROM ({NUMBERED_STAGING_SQL}) WHERE row_num > 1"

DUPLICATE_GROUP_SUMMARY_SQL = f"""
WITH numbered AS ({NUMBERED_STAGING_SQL})
SELECT k.company, k.location, k.industry, k.total_laid_off, k.percentage_laid_off, k.date, k.stage, k.country,
       k.funds_raised_millions, g.copies, g.spellings
FROM (SELECT * FROM numbered WHERE row_num = 1) k
JOIN (
  SELECT {', '.join(f'{_k(c)} AS k_{c}' if c in _TEXT else f'{c} AS k_{c}' for c in _NINE)},
         count(*) AS copies,
         count(DISTINCT ({_COLS})) AS spellings
  FROM numbered GROUP BY ALL HAVING count(*) >= 2
) g ON {' AND '.join(f'{_k("k." + c)} IS NOT DISTINCT FROM g.k_{c}' if c in _TEXT else f'k.{c} IS NOT DISTINCT FROM g.k_{c}' for c in _NINE)}"""

COMPANY_TRIM_PREVIEW_SQL = f"WITH {CLEAN_CTES}\nSELECT company, trim(company, ' ') AS trimmed_company FROM s1"

ROWS_FOR_COMPANY_SQL = f"""
WITH busiest AS (
  SELECT company FROM layoff_events WHERE company IS NOT NULL
  GROUP BY company ORDER BY count(*) DESC, company LIMIT 1
)
SELECT e.* FROM layoff_events e JOIN busiest b ON {_k('e.company')} = {_k('b.company')}"""

CRYPTO_PREFIX_ROWS_SQL = _with_clean(f"SELECT * FROM s2 WHERE {_k('industry')} LIKE 'crypto%' ORDER BY company")

MEASURELESS_ROWS_SQL = _with_clean(
    "SELECT * FROM s7 WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL"
)

MISSING_INDUSTRY_ROWS_SQL = _with_clean("SELECT * FROM s6 WHERE industry IS NULL OR industry = ''")

FILL_CANDIDATES_SQL = _with_clean(f"""
SELECT a.company, a.location, a.industry, b.industry AS donor_industry
FROM s6 a JOIN s6 b ON {_k('a.company')} = {_k('b.company')} AND {_k('a.location')} = {_k('b.location')}
WHERE (a.industry IS NULL OR a.industry = '') AND b.industry IS NOT NULL""")

DISTINCT_COUNTRIES_SQL = _with_clean(f"SELECT min(country) AS country FROM s4 GROUP BY {_k('country')}")

UNPARSEABLE_VALUES_SQL = f"""
SELECT 'date' AS "column", date AS value, count(*) AS rows FROM layoff_events
WHERE date IS NOT NULL AND {parse_date_sql('date')} IS NULL GROUP BY date
UNION ALL
SELECT 'percentage_laid_off', percentage_laid_off, count(*) FROM layoff_events
WHERE percentage_laid_off IS NOT NULL AND percentage_laid_off <> 'NULL'
  AND {parse_pct_sql('percentage_laid_off')} IS NULL GROUP BY percentage_laid_off"""

CLEANING_STAGE_COUNTS_SQL = _with_clean("""
SELECT 'raw' AS checkpoint, CAST(count(*) AS BIGINT) AS value FROM layoff_events
UNION ALL SELECT 'deduplicated', count(*) FROM s1
UNION ALL SELECT 'null_industry_before_fill', count(*) FILTER (WHERE industry IS NULL) FROM s6
UNION ALL SELECT 'null_industry_after_fill', count(*) FILTER (WHERE industry IS NULL) FROM s7
UNION ALL SELECT 'clean', count(*) FROM clean
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE date IS NULL) FROM clean
UNION ALL SELECT 'sum_total_laid_off', CAST(coalesce(sum(total_laid_off), 0) AS BIGINT) FROM clean""")


def _profile_row(c: str) -> str:
    text = c in _TEXT
    if c == "date":
        invalid = f"count(*) FILTER (WHERE date IS NOT NULL AND {parse_date_sql('date')} IS NULL)"
    elif c == "percentage_laid_off":
        invalid = ("count(*) FILTER (WHERE percentage_laid_off IS NOT NULL AND percentage_laid_off <> 'NULL' AND "
                   f"{parse_pct_sql('percentage_laid_off')} IS NULL)")
    elif not text:
        invalid = f"count(*) FILTER (WHERE {c} < 0)"
    else:
        invalid = "0"
    blanks = f"count(*) FILTER (WHERE {c} = '')" if text else "0"
    padded = f"count(*) FILTER (WHERE regexp_matches({c}, '^[ \\t\\r\\n]|[ \\t\\r\\n]$'))" if text else "0"
    return (f"SELECT '{c}' AS \"column\", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
            f"CAST({blanks} AS BIGINT) AS blanks, CAST({padded} AS BIGINT) AS padded, "
            f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, CAST({invalid} AS BIGINT) AS invalid FROM layoff_events")


RAW_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_row(c) for c in _NINE)

INDUSTRY_SPELLING_MAP_SQL = f"""
SELECT industry AS raw_industry,
       nullif(CASE WHEN {_k('industry')} LIKE 'crypto%' THEN 'Crypto' ELSE industry END, '') AS clean_industry,
       count(*) AS rows
FROM layoff_events GROUP BY industry"""

COUNTRY_SPELLING_MAP_SQL = """
SELECT country AS raw_country, rtrim(country, '.') AS clean_country, count(*) AS rows
FROM layoff_events GROUP BY country"""

COMPANY_NAME_VARIANTS_SQL = f"""
SELECT min(trim(company, ' ')) AS canonical, list_sort(list(DISTINCT company)) AS variants, count(*) AS rows
FROM layoff_events WHERE company IS NOT NULL
GROUP BY {_k("trim(company, ' ')")} HAVING count(DISTINCT company) >= 2"""

NEAR_DUPLICATE_EVENTS_SQL = _with_clean(f"""
SELECT min(company) AS company, min(location) AS location, min(industry) AS industry, total_laid_off,
       percentage_laid_off, min(stage) AS stage, min(country) AS country, funds_raised_millions,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS distinct_dates, count(*) AS rows
FROM clean WHERE date IS NOT NULL
GROUP BY {_k('company')}, {_k('location')}, {_k('industry')}, total_laid_off, percentage_laid_off, {_k('stage')},
         {_k('country')}, funds_raised_millions
HAVING count(DISTINCT date) >= 2""")

MAX_MEASURES_SQL = _with_clean(
    "SELECT max(total_laid_off) AS max_total_laid_off, max(percentage_laid_off) AS max_percentage_laid_off FROM clean"
)

DATE_RANGE_SQL = _with_clean("SELECT min(date) AS first_date, max(date) AS last_date FROM clean")

SHUTDOWNS_BY_FUNDING_SQL = _with_clean(
    "SELECT * FROM clean WHERE percentage_laid_off = 1 ORDER BY funds_raised_millions DESC NULLS LAST"
)


def _total_by(key: str) -> str:
    return _with_clean(f"""
SELECT min({key}) AS {key}, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM clean GROUP BY {_k(key)} ORDER BY total_laid_off DESC NULLS LAST""")


TOTAL_BY_COMPANY_SQL = _total_by("company")
TOTAL_BY_COUNTRY_SQL = _total_by("country")
TOTAL_BY_INDUSTRY_SQL = _total_by("industry")
TOTAL_BY_STAGE_SQL = _total_by("stage")

TOTAL_BY_YEAR_SQL = _with_clean("""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM clean GROUP BY 1 ORDER BY 1 DESC NULLS LAST""")

TOTAL_BY_QUARTER_SQL = _with_clean("""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM clean WHERE total_laid_off IS NOT NULL GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST""")

MONTHLY_RUNNING_TOTAL_SQL = _with_clean("""
, months AS (
  SELECT strftime(date, '%Y-%m') AS month, CAST(sum(total_laid_off) AS BIGINT) AS total_off
  FROM clean WHERE date IS NOT NULL GROUP BY 1
)
SELECT month, total_off,
       CAST(sum(total_off) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS rolling_total
FROM months ORDER BY month""").replace("\n, months AS", ", months AS")

_COMPANY_YEAR = f"""
SELECT min(lbl) OVER (PARTITION BY kk) AS company, years, total_laid_off FROM (
  SELECT {_k('company')} AS kk, min(company) AS lbl, CAST(year(date) AS INTEGER) AS years,
         CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
  FROM clean GROUP BY {_k('company')}, year(date))"""

TOTAL_BY_COMPANY_YEAR_SQL = _with_clean(_COMPANY_YEAR)

COMPANY_RANK_WITHIN_YEAR_SQL = _with_clean(f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY years ORDER BY total_laid_off DESC NULLS LAST) AS INTEGER)
         AS ranking_laid_offs
FROM ({_COMPANY_YEAR}) WHERE years IS NOT NULL""")

TOP_COMPANIES_PER_YEAR_SQL = f"""
SELECT * FROM ({COMPANY_RANK_WITHIN_YEAR_SQL}) WHERE ranking_laid_offs <= 5
ORDER BY years, ranking_laid_offs, company"""


def _ratio_ranking(direction: str) -> str:
    return _with_clean(f"""
SELECT company, funds_raised_millions, total_laid_off,
       {ratio_sql('total_laid_off', 'funds_raised_millions', 2, 'DECIMAL(20,2)')} AS layoffs_per_million
FROM clean WHERE funds_raised_millions > 0 AND total_laid_off IS NOT NULL
ORDER BY layoffs_per_million {direction}""")


RATIO_RANKING_DESC_SQL = _ratio_ranking("DESC")
RATIO_RANKING_ASC_SQL = _ratio_ranking("ASC")

REPEAT_COMPANIES_SQL = _with_clean(f"""
SELECT min(company) AS company, count(*) AS layoff_events, CAST(sum(total_laid_off) AS BIGINT) AS total
FROM clean GROUP BY {_k('company')} HAVING count(*) > 2 ORDER BY layoff_events DESC""")

AVG_PCT_BY_STAGE_SQL = _with_clean(f"""
SELECT min(stage) AS stage,
       {ratio_sql('sum(percentage_laid_off * 10000)', 'count(*) * 10000', 2, 'DECIMAL(5,2)')} AS avg_pct,
       CAST(sum(total_laid_off) AS BIGINT) AS total
FROM clean WHERE percentage_laid_off IS NOT NULL AND stage IS NOT NULL
GROUP BY {_k('stage')} ORDER BY avg_pct DESC""")

RATIO_BY_COUNTRY_SQL = _with_clean(f"""
SELECT min(country) AS country, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off,
       CAST(sum(funds_raised_millions) AS BIGINT) AS total_funding,
       {ratio_sql('sum(total_laid_off)', 'sum(funds_raised_millions)', 2, 'DECIMAL(20,2)')} AS ratio
FROM clean WHERE total_laid_off IS NOT NULL AND funds_raised_millions > 0
GROUP BY {_k('country')} ORDER BY ratio DESC""")

SHUTDOWNS_BY_INDUSTRY_SQL = _with_clean(f"""
SELECT min(industry) AS industry, count(*) AS companies_shutdown
FROM clean WHERE percentage_laid_off = 1 GROUP BY {_k('industry')} ORDER BY companies_shutdown DESC""")



def _k_group_year(key: str) -> str:
    return _with_clean(f"""
SELECT min(lbl) OVER (PARTITION BY kk) AS {key}, year, events, total_laid_off FROM (
  SELECT {_k(key)} AS kk, min({key}) AS lbl, CAST(year(date) AS INTEGER) AS year, count(*) AS events,
         CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
  FROM clean GROUP BY {_k(key)}, year(date))""")


COMPANY_PROFILE_SQL = _with_clean(f"""
, ind AS (SELECT {_k('company')} AS k, count(DISTINCT {_k('industry')}) AS industries FROM clean
          WHERE industry IS NOT NULL GROUP BY 1)
SELECT min(company) AS company, count(*) AS events, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off,
       min(date) AS first_date, max(date) AS last_date, max(percentage_laid_off) AS max_percentage_laid_off,
       coalesce(bool_or(percentage_laid_off = 1), false) AS any_shutdown,
       max(funds_raised_millions) AS max_funds_raised_millions,
       CAST(coalesce(any_value(ind.industries), 0) AS BIGINT) AS industries
FROM clean LEFT JOIN ind ON {_k('clean.company')} IS NOT DISTINCT FROM ind.k
GROUP BY {_k('company')}""").replace("\n, ind AS", ", ind AS")

COUNTRY_YEAR_TOTALS_SQL = _k_group_year("country")
STAGE_YEAR_TOTALS_SQL = _k_group_year("stage")

_DATED_YEAR = """
, yt AS (
  SELECT year, min(lbl) OVER (PARTITION BY kk) AS {key}, total_laid_off FROM (
    SELECT CAST(year(date) AS INTEGER) AS year, {kk} AS kk, min({key}) AS lbl,
           CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
    FROM clean WHERE date IS NOT NULL GROUP BY year(date), {kk})
)"""


def _dated_year(key: str, body: str) -> str:
    return _with_clean(_DATED_YEAR.format(key=key, kk=_k(key)) + body).replace("\n, yt AS", ", yt AS")


INDUSTRY_SHARE_BY_YEAR_SQL = _dated_year("industry", f"""
SELECT year, industry, total_laid_off,
       CASE WHEN whole <> 0 AND total_laid_off IS NOT NULL THEN
         {ratio_sql('(total_laid_off * CAST(sign(whole) AS BIGINT))', 'abs(whole)', 4, 'DECIMAL(23,4)')} END AS share
FROM (SELECT *, sum(total_laid_off) OVER (PARTITION BY year) AS whole FROM yt)""")

TOP_INDUSTRIES_PER_YEAR_SQL = _dated_year("industry", """
SELECT * FROM (
  SELECT year, industry, total_laid_off,
         CAST(dense_rank() OVER (PARTITION BY year ORDER BY total_laid_off DESC NULLS LAST) AS INTEGER) AS ranking
  FROM yt
) WHERE ranking <= 5""")

COUNTRY_MONTHLY_RUNNING_TOTAL_SQL = _with_clean(f"""
, m AS (
  SELECT min(lbl) OVER (PARTITION BY kk) AS country, month, total_off FROM (
    SELECT {_k('country')} AS kk, min(country) AS lbl, strftime(date, '%Y-%m') AS month,
           CAST(sum(total_laid_off) AS BIGINT) AS total_off
    FROM clean WHERE date IS NOT NULL GROUP BY 1, 3)
)
SELECT country, month, total_off,
       CAST(sum(total_off) OVER (PARTITION BY country ORDER BY month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_total
FROM m""").replace("\n, m AS", ", m AS")

TRAILING_THREE_MONTH_TOTALS_SQL = _with_clean("""
, m AS (
  SELECT strftime(date, '%Y-%m') AS month, year(date) * 12 + month(date) - 1 AS mi,
         CAST(sum(total_laid_off) AS BIGINT) AS total_off
  FROM clean WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT a.month, a.total_off, CAST(sum(b.total_off) AS BIGINT) AS trailing_three_months
FROM m a JOIN m b ON b.mi BETWEEN a.mi - 2 AND a.mi
GROUP BY a.month, a.total_off""").replace("\n, m AS", ", m AS")

COUNTRY_YOY_CHANGE_SQL = _dated_year("country", f"""
SELECT a.country, a.year, a.total_laid_off, b.total_laid_off AS prev_total,
       a.total_laid_off - b.total_laid_off AS change,
       CASE WHEN b.total_laid_off <> 0 AND a.total_laid_off IS NOT NULL THEN
         {ratio_sql('a.total_laid_off - b.total_laid_off', 'b.total_laid_off', 4, 'DECIMAL(20,4)')} END AS change_ratio
FROM yt a LEFT JOIN yt b ON {_k('a.country')} IS NOT DISTINCT FROM {_k('b.country')} AND b.year = a.year - 1""")

_KPI_VIEW_BODY = f"""
SELECT company, location, industry, country, stage, date, CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter, total_laid_off, percentage_laid_off AS pct_laid_off,
       funds_raised_millions AS funds_per_million,
       CASE WHEN percentage_laid_off = 1 THEN 'YES' ELSE 'NO' END AS full_shutdown,
       CASE WHEN funds_raised_millions > 0 AND total_laid_off IS NOT NULL THEN
         {ratio_sql('total_laid_off', 'funds_raised_millions', 4, 'DECIMAL(14,4)')} END AS layoffs_per_million_raised
FROM clean"""

KPI_SUMMARY_VIEW_SQL = _with_clean(_KPI_VIEW_BODY)

KPI_ROLLUP_SQL = _with_clean(f"""
, v AS (SELECT *, min(country) OVER (PARTITION BY {_k('country')}) AS country_label FROM ({_KPI_VIEW_BODY}))
SELECT CASE grouping(year, quarter, {_k('country')}) WHEN 0 THEN 'country' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
            ELSE 'all' END AS level,
       year, quarter, CASE WHEN grouping({_k('country')}) = 0 THEN min(country_label) END AS country,
       count(*) AS events, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off,
       count(*) FILTER (WHERE full_shutdown = 'YES') AS shutdowns,
       CASE WHEN count(layoffs_per_million_raised) > 0 THEN
         {ratio_sql('sum(layoffs_per_million_raised * 10000)', 'count(layoffs_per_million_raised) * 10000', 4, 'DECIMAL(18,4)')}
       END AS avg_layoffs_per_million
FROM v GROUP BY ROLLUP (year, quarter, {_k('country')})""").replace("\n, v AS", ", v AS")

SHUTDOWNS_BY_COUNTRY_YEAR_SQL = _with_clean(f"""
SELECT country, year, shutdowns, events, shutdown_share FROM (
  SELECT min(min(country)) OVER (PARTITION BY {_k('country')}) AS country, CAST(year(date) AS INTEGER) AS year,
         count(*) FILTER (WHERE percentage_laid_off = 1) AS shutdowns, count(*) AS events,
         {ratio_sql('count(*) FILTER (WHERE percentage_laid_off = 1)', 'count(*)', 4, 'DECIMAL(5,4)')} AS shutdown_share
  FROM clean GROUP BY {_k('country')}, year(date)
) WHERE shutdowns > 0""")

MEDIAN_PCT_BY_INDUSTRY_SQL = _with_clean(f"""
, r AS (
  SELECT {_k('industry')} AS k, industry, percentage_laid_off AS p,
         row_number() OVER (PARTITION BY {_k('industry')} ORDER BY percentage_laid_off) AS pos,
         count(*) OVER (PARTITION BY {_k('industry')}) AS n
  FROM clean WHERE percentage_laid_off IS NOT NULL
)
SELECT min(industry) AS industry, any_value(n) AS n,
       CAST((max(p) FILTER (WHERE pos = (n + 1) // 2) + max(p) FILTER (WHERE pos = n // 2 + 1)) * 0.5
            AS DECIMAL(6,5)) AS median_pct
FROM r GROUP BY k""").replace("\n, r AS", ", r AS")

# --- delivered CSV lines
_BOM = "﻿"
_PREP = f"regexp_replace(regexp_replace(line, '\\r$', ''), '^{_BOM}', '')"
_Q = '"(?:[^"]|"")*"'
_U = '(?:[^",][^,]*)?'
_HEADER = _COLS.replace(" ", "")
_UNQ = "CASE WHEN starts_with({t}, '\"') THEN replace({t}[2:-2], '\"\"', '\"') ELSE {t} END"


def _tok(i: int) -> str:
    return f"toks[{i + 1}]"


def _int_ok(i: int) -> str:
    v = _UNQ.format(t=_tok(i))
    return (f"({v} = '' OR {_tok(i)} = 'NULL' OR (regexp_full_match({v}, '-?[0-9]+') "
            f"AND TRY_CAST({v} AS INTEGER) IS NOT NULL))")


_CLASSIFIED = f"""
WITH p AS (SELECT *, {_PREP} AS l FROM layoff_csv_lines),
t AS (SELECT *, regexp_extract_all(l, '(?:^|,)({_Q}|{_U})', 1) AS toks,
             regexp_full_match(l, '(?:{_Q}|{_U})(?:,(?:{_Q}|{_U}))*') AS wq FROM p),
c AS (SELECT *, CASE WHEN l = '' THEN 'blank' WHEN l = '{_HEADER}' THEN 'header'
                     WHEN NOT wq THEN 'bad' WHEN len(toks) <> 9 THEN 'bad'
                     WHEN NOT ({_int_ok(3)} AND {_int_ok(8)}) THEN 'bad' ELSE 'good' END AS kind,
                CASE WHEN NOT wq THEN 'bad_quotes' WHEN len(toks) <> 9 THEN 'field_count' ELSE 'bad_integer' END
                  AS why FROM t)"""


def _field(i: int, name: str, is_int: bool) -> str:
    v = f"CASE WHEN {_tok(i)} = 'NULL' THEN NULL ELSE {_UNQ.format(t=_tok(i))} END"
    return f"CAST(nullif({v}, '') AS INTEGER) AS {name}" if is_int else f"{v} AS {name}"


_GOOD_ROWS = ", ".join(_field(i, c, c in ("total_laid_off", "funds_raised_millions")) for i, c in enumerate(_NINE))

RAW_CSV_LOAD_SQL = f"{_CLASSIFIED}\nSELECT {_GOOD_ROWS} FROM c WHERE kind = 'good'"

CSV_QUARANTINE_SQL = f"{_CLASSIFIED}\nSELECT line_id, file_name, line_no, line, why AS reason FROM c WHERE kind = 'bad'"

CSV_FILE_REPORT_SQL = f"""{_CLASSIFIED}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines, count(*) FILTER (WHERE kind = 'good') AS good_lines,
       count(*) FILTER (WHERE kind = 'bad') AS bad_lines, arg_min(starts_with(line, '{_BOM}'), line_no) AS bom,
       count(*) FILTER (WHERE ends_with(line, chr(13))) AS cr_lines
FROM c GROUP BY file_name"""

REDELIVERED_FILES_SQL = """
WITH f AS (SELECT file_name, list(line ORDER BY line_no) AS content, count(*) AS lines
           FROM layoff_csv_lines GROUP BY file_name),
g AS (SELECT content, min(file_name) AS first_file, count(*) AS copies FROM f GROUP BY content HAVING count(*) >= 2)
SELECT f.file_name, g.first_file, g.copies, f.lines FROM f JOIN g ON f.content = g.content"""

STAGING_SNAPSHOT_SQL = f"SELECT {_COLS} FROM layoff_events"

LOOKUP_LAYOUT_WRITE_SQL = CLEAN_LAYOFFS_SQL

FILTERED_LOOKUP_SQL = _with_clean(f"""
SELECT * FROM clean WHERE date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
  AND {_k('country')} = 'united states'""")

ANALYSIS_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS rows FROM ({sql})" for name, sql in [
        ("max_measures", MAX_MEASURES_SQL), ("shutdowns_by_funding", SHUTDOWNS_BY_FUNDING_SQL),
        ("total_by_company", TOTAL_BY_COMPANY_SQL), ("date_range", DATE_RANGE_SQL),
        ("total_by_country", TOTAL_BY_COUNTRY_SQL), ("total_by_industry", TOTAL_BY_INDUSTRY_SQL),
        ("total_by_year", TOTAL_BY_YEAR_SQL), ("total_by_stage", TOTAL_BY_STAGE_SQL),
        ("monthly_running_total", MONTHLY_RUNNING_TOTAL_SQL), ("top_companies_per_year", TOP_COMPANIES_PER_YEAR_SQL),
        ("ratio_ranking_desc", RATIO_RANKING_DESC_SQL), ("ratio_ranking_asc", RATIO_RANKING_ASC_SQL),
        ("repeat_companies", REPEAT_COMPANIES_SQL), ("total_by_quarter", TOTAL_BY_QUARTER_SQL),
        ("avg_pct_by_stage", AVG_PCT_BY_STAGE_SQL), ("ratio_by_country", RATIO_BY_COUNTRY_SQL),
        ("shutdowns_by_industry", SHUTDOWNS_BY_INDUSTRY_SQL),
    ]
)

# The clean table built from the delivered CSV lines instead of layoff_events.
FULL_REFRESH_SQL = (
    f"WITH csv_raw AS ({RAW_CSV_LOAD_SQL.replace(chr(10), ' ').replace('WITH p AS', 'SELECT * FROM (WITH p AS', 1)})),"
    + CLEAN_CTES.replace("FROM layoff_events", "FROM csv_raw", 1)
    + "\nSELECT * FROM clean"
)


# --- the feed
_MSGS = "(SELECT DISTINCT * FROM layoff_feed)"
_FEED_CLEAN_COLS = f"""trim(company, ' ') AS company, location,
       nullif(CASE WHEN {_k('industry')} LIKE 'crypto%' THEN 'Crypto' ELSE industry END, '') AS industry,
       total_laid_off, {parse_pct_sql('percentage_laid_off')} AS percentage_laid_off,
       {parse_date_sql('date')} AS date, stage, rtrim(country, '.') AS country, funds_raised_millions"""

FEED_REPLAY_DEDUP_SQL = f"SELECT * FROM {_MSGS}"

STREAM_CLEAN_FEED_SQL = f"""
SELECT feed_id, received_at, {_FEED_CLEAN_COLS}
FROM {_MSGS} WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL"""

_KEYED_FEED = f"""(SELECT feed_id, received_at, {_FEED_CLEAN_COLS} FROM {_MSGS})"""

FEED_UPSERT_LATEST_SQL = f"""
SELECT company, location, date, industry, total_laid_off, percentage_laid_off, stage, country,
       funds_raised_millions, feed_id, received_at, versions FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY {_k('company')}, {_k('location')}, date) AS versions
  FROM {_KEYED_FEED} WHERE company IS NOT NULL AND date IS NOT NULL
  WINDOW w AS (PARTITION BY {_k('company')}, {_k('location')}, date ORDER BY received_at DESC, feed_id DESC)
) WHERE rn = 1"""

EVENT_REVISION_HISTORY_SQL = f"""
WITH m AS (
  SELECT *, first_value(company) OVER w AS c0, first_value(location) OVER w AS l0,
         lag(feed_id) OVER w AS prev_id, lag(total_laid_off) OVER w AS prev_n, lag(percentage_laid_off) OVER w AS prev_p
  FROM {_KEYED_FEED} WHERE company IS NOT NULL AND date IS NOT NULL
  WINDOW w AS (PARTITION BY {_k('company')}, {_k('location')}, date ORDER BY received_at, feed_id)
), s AS (
  SELECT * FROM m WHERE prev_id IS NULL OR total_laid_off IS DISTINCT FROM prev_n
                     OR percentage_laid_off IS DISTINCT FROM prev_p
)
SELECT c0 AS company, l0 AS location, date,
       CAST(row_number() OVER v AS INTEGER) AS version, feed_id, total_laid_off, percentage_laid_off,
       received_at AS valid_from, lead(received_at) OVER v AS valid_to, lead(received_at) OVER v IS NULL AS is_current
FROM s WINDOW v AS (PARTITION BY {_k('company')}, {_k('location')}, date ORDER BY received_at, feed_id)"""

LATE_FEED_ROWS_SQL = f"""
SELECT feed_id, received_at, event_date, CAST(date_diff('day', event_date, CAST(received_at AS DATE)) AS INTEGER) AS lag_days,
       company, source
FROM (SELECT *, {parse_date_sql('date')} AS event_date FROM {_MSGS})
WHERE event_date IS NOT NULL AND date_diff('day', event_date, CAST(received_at AS DATE)) > 30"""

STREAM_MONTHLY_TOTALS_SQL = f"""
SELECT strftime(d, '%Y-%m') AS month, count(*) AS messages, CAST(sum(total_laid_off) AS BIGINT) AS total_off
FROM (SELECT *, {parse_date_sql('date')} AS d FROM {_MSGS}) WHERE d IS NOT NULL GROUP BY 1"""

STREAM_COMPANY_EVENT_COUNTS_SQL = f"""
SELECT min(trim(company, ' ')) AS company, count(*) AS messages, CAST(sum(total_laid_off) AS BIGINT) AS total_reported,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM {_MSGS} GROUP BY {_k("trim(company, ' ')")}"""

STREAM_SHUTDOWN_ALERTS_SQL = f"""
WITH m AS (SELECT *, {parse_date_sql('date')} AS event_date FROM {_MSGS})
SELECT company, event_date, feed_id, received_at FROM (
  SELECT trim(company, ' ') AS company, event_date, feed_id, received_at,
         row_number() OVER (PARTITION BY {_k("trim(company, ' ')")}, event_date ORDER BY received_at, feed_id) AS rn
  FROM m WHERE {parse_pct_sql('percentage_laid_off')} = 1
) WHERE rn = 1"""

STREAM_SOURCE_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', received_at) AS window_start, source, count(*) AS messages
FROM {_MSGS} GROUP BY 1, 2"""

INCREMENTAL_FEED_MERGE_SQL = (
    f"WITH merged_raw AS (SELECT {_COLS} FROM layoff_events UNION ALL SELECT {_COLS} FROM {_MSGS}),"
    + CLEAN_CTES.replace("FROM layoff_events", "FROM merged_raw", 1)
    + "\nSELECT * FROM clean"
)

CLEAN_TABLE_CHANGES_SQL = f"""
WITH b AS ({CLEAN_LAYOFFS_SQL}), a AS ({INCREMENTAL_FEED_MERGE_SQL}),
u AS (SELECT {_COLS}, 1 AS b, 0 AS a FROM b UNION ALL SELECT {_COLS}, 0, 1 FROM a)
SELECT {_COLS}, CAST(sum(b) AS BIGINT) AS copies_before, CAST(sum(a) AS BIGINT) AS copies_after
FROM u GROUP BY {_COLS} HAVING sum(b) <> sum(a)"""

CONSOLIDATED_EVENTS_SQL = f"""
WITH r AS (
  SELECT {_COLS}, NULL::TIMESTAMP AS received_at, NULL::BIGINT AS feed_id, 'table' AS source FROM layoff_events
  UNION ALL SELECT {_COLS}, NULL, NULL, 'csv' FROM ({RAW_CSV_LOAD_SQL})
  UNION ALL SELECT {_COLS}, received_at, feed_id, 'feed' FROM {_MSGS}
), k AS (
  SELECT source, received_at, feed_id, {_FEED_CLEAN_COLS} FROM r
  WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL
), o AS (
  SELECT *, {_k('company')} AS ck, {_k('location')} AS lk,
         row_number() OVER (PARTITION BY {_k('company')}, {_k('location')}, date
           ORDER BY received_at DESC NULLS LAST, feed_id DESC NULLS LAST, total_laid_off DESC NULLS LAST,
                    percentage_laid_off DESC NULLS LAST) AS rn
  FROM k WHERE company IS NOT NULL AND date IS NOT NULL
)
SELECT min(company) AS company, min(location) AS location, date,
       max(total_laid_off) FILTER (rn = 1) AS total_laid_off,
       max(percentage_laid_off) FILTER (rn = 1) AS percentage_laid_off, count(*) AS reports,
       bool_or(source = 'table') AS in_table, bool_or(source = 'csv') AS in_csv, bool_or(source = 'feed') AS in_feed,
       min(total_laid_off) AS min_total, max(total_laid_off) AS max_total
FROM o GROUP BY ck, lk, date"""

MONTHLY_TOTALS_AS_KNOWN_SQL = f"""
WITH h AS ({EVENT_REVISION_HISTORY_SQL}),
l AS (SELECT date_trunc('month', max(valid_from)) AS last FROM h),
f AS (SELECT date_trunc('month', date) AS m, date_trunc('month', min(valid_from)) AS first FROM h GROUP BY 1),
g AS (SELECT m, unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS a FROM f, l)
SELECT strftime(m, '%Y-%m') AS month, strftime(a, '%Y-%m') AS as_of, count(h.version) AS events,
       CAST(sum(h.total_laid_off) AS BIGINT) AS total_off
FROM g LEFT JOIN h ON date_trunc('month', h.date) = m AND h.valid_from < a + INTERVAL 1 MONTH
                  AND (h.valid_to IS NULL OR h.valid_to >= a + INTERVAL 1 MONTH)
GROUP BY 1, 2"""

REPEAT_LAYOFF_COHORTS_SQL = _with_clean(f""",
d AS (SELECT DISTINCT {_k('company')} AS c, date FROM clean WHERE company IS NOT NULL AND date IS NOT NULL),
o AS (SELECT c, year(date) * 4 + quarter(date) - 1 AS q, row_number() OVER (PARTITION BY c ORDER BY date) AS n FROM d),
p AS (SELECT c, min(q) AS cohort, max(q) FILTER (n = 2) AS second FROM o GROUP BY c),
g AS (SELECT cohort, unnest(generate_series(cohort, (SELECT max(q) FROM o))) AS q
      FROM (SELECT DISTINCT cohort FROM p))
SELECT CAST(cohort // 4 AS INTEGER) AS cohort_year, CAST(cohort % 4 + 1 AS INTEGER) AS cohort_quarter,
       CAST(q - cohort AS INTEGER) AS quarters_since, count(*) AS companies, count(*) FILTER (second <= q) AS again,
       {ratio_sql('count(*) FILTER (second <= q)', 'count(*)', 4, 'DECIMAL(5,4)')} AS again_share
FROM g JOIN p USING (cohort) GROUP BY cohort, q""").replace("\n,\nd AS", ",\nd AS")

STREAM_FEED_TRIAGE_SQL = f"""
WITH {CLEAN_CTES},
e AS (SELECT *, {_k('company')} AS ck, {_k('location')} AS lk FROM clean WHERE company IS NOT NULL AND date IS NOT NULL),
m AS (SELECT *, {_k('company')} AS ck, {_k('location')} AS lk FROM {_KEYED_FEED})
SELECT m.feed_id, any_value(m.received_at) AS received_at, max(m.total_laid_off) AS total_laid_off,
       CASE WHEN any_value(m.ck) IS NULL OR any_value(m.date) IS NULL THEN 'no_key'
            WHEN count(e.ck) = 0 THEN 'new'
            WHEN bool_or(e.ck IS NOT NULL AND e.total_laid_off IS NOT DISTINCT FROM m.total_laid_off
                         AND e.percentage_laid_off IS NOT DISTINCT FROM m.percentage_laid_off) THEN 'known'
            ELSE 'revised' END AS status,
       max(e.total_laid_off) AS known_total
FROM m LEFT JOIN e ON e.ck = m.ck AND e.lk IS NOT DISTINCT FROM m.lk AND e.date = m.date
GROUP BY m.feed_id"""

_NAMED_CTES = f"""{CLEAN_CTES},
named AS (SELECT * REPLACE (min(company) OVER (PARTITION BY {_k('company')}) AS company,
                            min(industry) OVER (PARTITION BY {_k('industry')}) AS industry) FROM clean)"""

LAYOFF_WAVES_SQL = f"""
WITH {_NAMED_CTES},
b AS (SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY company ORDER BY date) <= 60 THEN 0 ELSE 1 END AS begins
      FROM named WHERE company IS NOT NULL AND date IS NOT NULL),
w AS (SELECT *, CAST(sum(begins) OVER (PARTITION BY company ORDER BY date) AS INTEGER) AS wave FROM b)
SELECT company, wave, min(date) AS first_date, max(date) AS last_date, CAST(max(date) - min(date) AS INTEGER) AS days,
       count(*) AS events, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM w GROUP BY company, wave"""

COMPETITOR_LAYOFFS_NEARBY_SQL = f"""
WITH {_NAMED_CTES},
e AS MATERIALIZED (SELECT * FROM named WHERE company IS NOT NULL AND industry IS NOT NULL AND date IS NOT NULL)
SELECT k.company, k.industry, k.date, count(DISTINCT o.company) AS competitors, count(o.company) AS competitor_events,
       CAST(sum(o.total_laid_off) AS BIGINT) AS competitor_total
FROM (SELECT DISTINCT company, industry, date FROM e) k
LEFT JOIN e o ON o.industry = k.industry AND o.company <> k.company AND abs(o.date - k.date) <= 30
GROUP BY ALL"""

FILL_FROM_EARLIER_EVENTS_SQL = f"""
WITH {CLEAN_CTES},
r AS MATERIALIZED (SELECT *, {_k('company')} AS k, row_number() OVER () AS id FROM clean),
s AS (SELECT r.id, arg_max(o.stage, (o.date, -o.place)) AS value, max(o.date) AS day
      FROM r JOIN (SELECT *, row_number() OVER (ORDER BY stage) AS place FROM r) o
      ON o.k = r.k AND o.date <= r.date AND o.stage IS NOT NULL WHERE r.stage IS NULL GROUP BY r.id),
f AS (SELECT r.id, max((o.date, o.funds_raised_millions)) AS latest
      FROM r JOIN r o ON o.k = r.k AND o.date <= r.date AND o.funds_raised_millions IS NOT NULL
      WHERE r.funds_raised_millions IS NULL GROUP BY r.id)
SELECT company, location, industry, total_laid_off, percentage_laid_off, date, coalesce(stage, s.value) AS stage, country,
       coalesce(funds_raised_millions, latest[2]) AS funds_raised_millions, s.day AS stage_from, latest[1] AS funds_from
FROM r LEFT JOIN s USING (id) LEFT JOIN f USING (id)"""

_RULE_COLUMNS = ["company", "country", "funds_raised_millions", "industry", "location", "stage"]


def _rule(determinants: tuple[str, ...], dependent: str) -> str:
    names = [f"'{c}'" for c in determinants] + ["NULL"]
    columns = ", ".join(determinants)
    return f"""SELECT {names[0]} AS determinant_1, {names[1]} AS determinant_2, '{dependent}' AS dependent,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS groups, CAST(coalesce(sum(n - most), 0) AS BIGINT) AS broken,
       {ratio_sql('sum(n - most)', 'nullif(sum(n), 0)', 4, 'DECIMAL(5,4)')} AS broken_share
FROM (SELECT sum(c) AS n, max(c) AS most FROM (
  SELECT {columns}, count(*) AS c FROM v WHERE {' IS NOT NULL AND '.join([*determinants, dependent])} IS NOT NULL GROUP BY {columns}, {dependent}
) GROUP BY {columns})"""


ALMOST_KEPT_RULES_SQL = f"""
WITH {CLEAN_CTES},
v AS MATERIALIZED (SELECT {', '.join(c if c.startswith('funds') else f"{_k(c)} AS {c}" for c in _RULE_COLUMNS)} FROM clean)
""" + "\nUNION ALL\n".join(
    _rule(determinants, dependent)
    for size in (1, 2) for determinants in combinations(_RULE_COLUMNS, size) for dependent in _RULE_COLUMNS if dependent not in determinants
)

FEED_SOURCE_SCORECARD_SQL = f"""
WITH h AS ({EVENT_REVISION_HISTORY_SQL}),
m AS (SELECT DISTINCT feed_id, source FROM layoff_feed),
sent AS (SELECT m.source, count(*) AS messages FROM {_KEYED_FEED} k JOIN m USING (feed_id)
         WHERE k.company IS NOT NULL AND k.date IS NOT NULL GROUP BY m.source),
e AS (SELECT m.source, h.valid_to IS NOT NULL AS revised, CAST(h.valid_from AS DATE) - h.date AS delay
      FROM h JOIN m USING (feed_id) WHERE h.version = 1)
SELECT sent.source, any_value(messages) AS messages, count(e.delay) AS first_reports,
       count(*) FILTER (e.revised) AS revised,
       {ratio_sql('count(*) FILTER (e.revised)', 'nullif(count(e.delay), 0)', 4, 'DECIMAL(5,4)')} AS revised_share,
       median(e.delay) AS median_delay_days
FROM sent LEFT JOIN e ON e.source IS NOT DISTINCT FROM sent.source GROUP BY sent.source"""

# ratios of sums in floating point: compare with a tolerance
MONTHLY_TOTALS_NOWCAST_SQL = f"""
WITH k AS (SELECT month, CAST(datediff('month', strptime(month, '%Y-%m'), strptime(as_of, '%Y-%m')) AS INTEGER) AS age,
                  coalesce(total_off, 0) AS total FROM ({MONTHLY_TOTALS_AS_KNOWN_SQL})),
t AS (SELECT * FROM k WHERE age >= 0),
g AS (SELECT a.age, coalesce(sum(b.total) / nullif(sum(a.total), 0), 1) AS growth
      FROM t a JOIN t b ON b.month = a.month AND b.age = a.age + 1 GROUP BY a.age),
l AS (SELECT month, max(age) AS age, arg_max(total, age) AS known_total FROM t GROUP BY month)
SELECT *, known_total * factor AS expected_total FROM (
  SELECT month, l.age, known_total, coalesce(product(growth), 1) AS factor FROM l LEFT JOIN g ON g.age >= l.age GROUP BY month, l.age, known_total
)"""

# The clean table of the events and all CSV files but the last one and those with its content.
CSV_FILE_ROLLBACK_SQL = f"""
WITH files AS (SELECT file_name, list(line ORDER BY line_no) AS content FROM layoff_csv_lines GROUP BY file_name),
withdrawn AS (SELECT file_name FROM files WHERE content = (SELECT arg_max(content, file_name) FROM files)),
bag AS (SELECT {_COLS} FROM layoff_events
        UNION ALL SELECT * FROM ({RAW_CSV_LOAD_SQL} AND file_name NOT IN (SELECT file_name FROM withdrawn))),
{CLEAN_CTES.replace("FROM layoff_events", "FROM bag", 1)}
SELECT * FROM clean"""

# query name -> reference SQL
REFERENCE_SQL = {
    "layoff_waves": LAYOFF_WAVES_SQL,
    "competitor_layoffs_nearby": COMPETITOR_LAYOFFS_NEARBY_SQL,
    "fill_from_earlier_events": FILL_FROM_EARLIER_EVENTS_SQL,
    "almost_kept_rules": ALMOST_KEPT_RULES_SQL,
    "feed_source_scorecard": FEED_SOURCE_SCORECARD_SQL,
    "clean_layoffs": CLEAN_LAYOFFS_SQL,
    "clean_layoffs_as_written": CLEAN_LAYOFFS_AS_WRITTEN_SQL,
    "numbered_staging": NUMBERED_STAGING_SQL,
    "find_duplicates": FIND_DUPLICATES_SQL,
    "duplicate_group_summary": DUPLICATE_GROUP_SUMMARY_SQL,
    "company_trim_preview": COMPANY_TRIM_PREVIEW_SQL,
    "rows_for_company": ROWS_FOR_COMPANY_SQL,
    "crypto_prefix_rows": CRYPTO_PREFIX_ROWS_SQL,
    "measureless_rows": MEASURELESS_ROWS_SQL,
    "missing_industry_rows": MISSING_INDUSTRY_ROWS_SQL,
    "fill_candidates": FILL_CANDIDATES_SQL,
    "distinct_countries": DISTINCT_COUNTRIES_SQL,
    "unparseable_values": UNPARSEABLE_VALUES_SQL,
    "cleaning_stage_counts": CLEANING_STAGE_COUNTS_SQL,
    "raw_quality_profile": RAW_QUALITY_PROFILE_SQL,
    "industry_spelling_map": INDUSTRY_SPELLING_MAP_SQL,
    "country_spelling_map": COUNTRY_SPELLING_MAP_SQL,
    "company_name_variants": COMPANY_NAME_VARIANTS_SQL,
    "near_duplicate_events": NEAR_DUPLICATE_EVENTS_SQL,
    "max_measures": MAX_MEASURES_SQL,
    "date_range": DATE_RANGE_SQL,
    "shutdowns_by_funding": SHUTDOWNS_BY_FUNDING_SQL,
    "total_by_company": TOTAL_BY_COMPANY_SQL,
    "total_by_country": TOTAL_BY_COUNTRY_SQL,
    "total_by_industry": TOTAL_BY_INDUSTRY_SQL,
    "total_by_year": TOTAL_BY_YEAR_SQL,
    "total_by_stage": TOTAL_BY_STAGE_SQL,
    "total_by_quarter": TOTAL_BY_QUARTER_SQL,
    "monthly_running_total": MONTHLY_RUNNING_TOTAL_SQL,
    "total_by_company_year": TOTAL_BY_COMPANY_YEAR_SQL,
    "company_rank_within_year": COMPANY_RANK_WITHIN_YEAR_SQL,
    "top_companies_per_year": TOP_COMPANIES_PER_YEAR_SQL,
    "ratio_ranking_desc": RATIO_RANKING_DESC_SQL,
    "ratio_ranking_asc": RATIO_RANKING_ASC_SQL,
    "repeat_companies": REPEAT_COMPANIES_SQL,
    "avg_pct_by_stage": AVG_PCT_BY_STAGE_SQL,
    "ratio_by_country": RATIO_BY_COUNTRY_SQL,
    "shutdowns_by_industry": SHUTDOWNS_BY_INDUSTRY_SQL,
    "company_profile": COMPANY_PROFILE_SQL,
    "country_year_totals": COUNTRY_YEAR_TOTALS_SQL,
    "stage_year_totals": STAGE_YEAR_TOTALS_SQL,
    "industry_share_by_year": INDUSTRY_SHARE_BY_YEAR_SQL,
    "top_industries_per_year": TOP_INDUSTRIES_PER_YEAR_SQL,
    "country_monthly_running_total": COUNTRY_MONTHLY_RUNNING_TOTAL_SQL,
    "trailing_three_month_totals": TRAILING_THREE_MONTH_TOTALS_SQL,
    "country_yoy_change": COUNTRY_YOY_CHANGE_SQL,
    "kpi_summary_view": KPI_SUMMARY_VIEW_SQL,
    "kpi_rollup": KPI_ROLLUP_SQL,
    "shutdowns_by_country_year": SHUTDOWNS_BY_COUNTRY_YEAR_SQL,
    "median_pct_by_industry": MEDIAN_PCT_BY_INDUSTRY_SQL,
    "raw_csv_load": RAW_CSV_LOAD_SQL,
    "csv_quarantine": CSV_QUARANTINE_SQL,
    "csv_file_report": CSV_FILE_REPORT_SQL,
    "redelivered_files": REDELIVERED_FILES_SQL,
    "staging_snapshot": STAGING_SNAPSHOT_SQL,
    "lookup_layout_write": LOOKUP_LAYOUT_WRITE_SQL,
    "filtered_lookup": FILTERED_LOOKUP_SQL,
    "analysis_refresh": ANALYSIS_REFRESH_SQL,
    "full_refresh": FULL_REFRESH_SQL,
    "feed_replay_dedup": FEED_REPLAY_DEDUP_SQL,
    "stream_clean_feed": STREAM_CLEAN_FEED_SQL,
    "feed_upsert_latest": FEED_UPSERT_LATEST_SQL,
    "event_revision_history": EVENT_REVISION_HISTORY_SQL,
    "late_feed_rows": LATE_FEED_ROWS_SQL,
    "stream_monthly_totals": STREAM_MONTHLY_TOTALS_SQL,
    "stream_company_event_counts": STREAM_COMPANY_EVENT_COUNTS_SQL,
    "stream_shutdown_alerts": STREAM_SHUTDOWN_ALERTS_SQL,
    "stream_source_hourly_counts": STREAM_SOURCE_HOURLY_COUNTS_SQL,
    "incremental_feed_merge": INCREMENTAL_FEED_MERGE_SQL,
    "clean_table_changes": CLEAN_TABLE_CHANGES_SQL,
    "consolidated_events": CONSOLIDATED_EVENTS_SQL,
    "monthly_totals_as_known": MONTHLY_TOTALS_AS_KNOWN_SQL,
    "repeat_layoff_cohorts": REPEAT_LAYOFF_COHORTS_SQL,
    "stream_feed_triage": STREAM_FEED_TRIAGE_SQL,
    "csv_file_rollback": CSV_FILE_ROLLBACK_SQL,
}
