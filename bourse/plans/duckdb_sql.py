"""DuckDB SQL stating what the batch jobs return, as an independent check.

The SQL reads the input tables as views named ``listings``, ``daily_quotes``,
``record_lines`` and ``quote_messages``.  It is written with joins where the
Spark jobs use single aggregations or windows, and computes in integer
hundredths (cents) with explicit half-away-from-zero division, so that the
two agree to the last digit.
"""

# Half-away-from-zero integer division, a / b for b > 0.
def _half_up(a: str, b: str) -> str:
    return f"(sign({a}) * ((2 * abs({a}) + ({b})) // nullif(2 * ({b}), 0)))"


def _signed_half_up(a: str, b: str) -> str:
    """a / b rounded half away from zero for any sign of b; NULL for b = 0."""
    return (
        f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // nullif(2 * abs({b}), 0)))"
    )


def _cents_mean(x: str, places: int = 6) -> str:
    micro = f"sum(({x}::DECIMAL(38,{places}) * {10**places})::HUGEINT)"
    return _half_up(micro, f"{10 ** (places - 2)} * count({x})")


DATE_SHAPE = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"
VALID_DATE = (
    f"coalesce(regexp_full_match(trading_date, {DATE_SHAPE}) "
    "AND try_strptime(trading_date, '%d/%m/%Y') IS NOT NULL, false)"
)

AVERAGES = f"""
quotes AS (
  SELECT *, CASE WHEN {VALID_DATE} THEN try_strptime(trading_date, '%d/%m/%Y') END AS d
  FROM daily_quotes
),
averages AS (
  SELECT code, year(d)::INT AS trading_year, month(d)::INT AS trading_month,
         {_cents_mean('open')} AS open_c, {_cents_mean('close')} AS close_c,
         {_cents_mean('low')} AS low_c, {_cents_mean('high')} AS high_c,
         {_cents_mean('volume')} AS volume_c
  FROM quotes GROUP BY code, year(d), month(d)
)"""

MONTHLY = f"""{AVERAGES},
monthly AS (
  SELECT a.trading_year, a.trading_month, l.code AS company_code, l.name AS company_name,
         trim(split_part(l.headquarter, ';', 1), ' ') AS headquarters,
         l.sector, l.sub_industry, open_c, close_c, low_c, high_c, volume_c
  FROM averages a JOIN listings l ON a.code = l.code
)"""

MONTHLY_OUT = """trading_year, trading_month, company_code, company_name, headquarters, sector,
  sub_industry, open_c::DOUBLE / 100 AS opening, close_c::DOUBLE / 100 AS closing,
  low_c::DOUBLE / 100 AS low, high_c::DOUBLE / 100 AS high, volume_c::DOUBLE / 100 AS volume"""

GROWTH_PCT = _signed_half_up("(close_c - open_c) * 10000", "open_c")

GROWTH = f"""{MONTHLY},
bounds AS (
  SELECT company_code, company_name, min(trading_year) AS min_year, max(trading_year) AS max_year,
         min(trading_month) AS min_month, max(trading_month) AS max_month
  FROM monthly GROUP BY company_code, company_name
),
st AS (
  SELECT DISTINCT m.company_code, m.company_name, m.open_c
  FROM monthly m JOIN bounds b ON m.company_code = b.company_code AND m.company_name = b.company_name
  WHERE m.trading_year = b.min_year AND m.trading_month = b.min_month
),
en AS (
  SELECT DISTINCT m.company_code, m.company_name, m.close_c
  FROM monthly m JOIN bounds b ON m.company_code = b.company_code AND m.company_name = b.company_name
  WHERE m.trading_year = b.max_year AND m.trading_month = b.max_month
),
growth AS (
  SELECT st.company_code, st.company_name, open_c, close_c,
         {GROWTH_PCT}::DOUBLE / 100 AS growth_percent
  FROM st JOIN en ON st.company_code = en.company_code AND st.company_name = en.company_name
)"""

CHRONO = f"""{MONTHLY},
periods AS (
  SELECT company_code, company_name,
         min(trading_year * 12 + trading_month) AS fp, max(trading_year * 12 + trading_month) AS lp
  FROM monthly
  WHERE company_name IS NOT NULL AND trading_year IS NOT NULL AND trading_month IS NOT NULL
  GROUP BY company_code, company_name
),
cst AS (
  SELECT DISTINCT p.company_code, p.company_name, p.fp, p.lp, m.open_c
  FROM periods p JOIN monthly m ON m.company_code = p.company_code
   AND m.company_name = p.company_name AND m.trading_year * 12 + m.trading_month = p.fp
),
cen AS (
  SELECT DISTINCT p.company_code, p.company_name, m.close_c
  FROM periods p JOIN monthly m ON m.company_code = p.company_code
   AND m.company_name = p.company_name AND m.trading_year * 12 + m.trading_month = p.lp
),
chrono AS (
  SELECT cst.company_code, cst.company_name, fp, lp, open_c, close_c,
         {GROWTH_PCT}::DOUBLE / 100 AS growth_percent
  FROM cst JOIN cen ON cst.company_code = cen.company_code AND cst.company_name = cen.company_name
)"""

SECTOR_MEANS = f"""{MONTHLY},
jan AS (
  SELECT sector, trading_year, {_half_up('sum(open_c)', 'count(open_c)')} AS jan_c
  FROM monthly WHERE trading_month = 1 AND sector IS NOT NULL AND trading_year IS NOT NULL
  GROUP BY sector, trading_year
),
dec AS (
  SELECT sector, trading_year, {_half_up('sum(close_c)', 'count(close_c)')} AS dec_c
  FROM monthly WHERE trading_month = 12 AND sector IS NOT NULL AND trading_year IS NOT NULL
  GROUP BY sector, trading_year
)"""

SECTOR_GROWTH = f"""{SECTOR_MEANS},
sg AS (
  SELECT jan.sector, jan.trading_year, (dec_c - jan_c)::DOUBLE / 100 AS growth
  FROM jan JOIN dec ON jan.sector = dec.sector AND jan.trading_year = dec.trading_year
)"""

LISTING_ORDER = "code NULLS FIRST, headquarter NULLS FIRST, sector NULLS FIRST, sub_industry NULLS FIRST"
SURPLUS = f"""numbered AS (
  SELECT code, name, headquarter, sector, sub_industry,
         row_number() OVER (PARTITION BY name ORDER BY {LISTING_ORDER}) AS rn
  FROM listings
)"""


# Feed and message decoding: typed fields checked with json_type.
def _field(doc: str, name: str, kind: str) -> str:
    path = f"'$.\"{name}\"'"
    t = f"json_type({doc}, {path})"
    if kind == "int":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({doc}, {path}) AS INTEGER) END"
    if kind == "double":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract({doc}, {path}) AS DOUBLE) END"
    return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({doc}, {path}) END"


def _decoded(doc: str, obj: str) -> str:
    name = (
        f"coalesce({_field(doc, 'comapany_name', 'str')}, {_field(doc, 'company_name', 'str')})"
    )
    cols = [
        ("trading_year", _field(doc, "trading_year", "int")),
        ("trading_month", _field(doc, "trading_month", "int")),
        ("company_code", _field(doc, "company_code", "str")),
        ("company_name", name),
        ("headquarters", _field(doc, "headquarters", "str")),
        ("sector", _field(doc, "sector", "str")),
        ("sub_industry", _field(doc, "sub_industry", "str")),
        ("opening", _field(doc, "opening", "double")),
        ("closing", _field(doc, "closing", "double")),
        ("low", _field(doc, "low", "double")),
        ("high", _field(doc, "high", "double")),
        ("volume", _field(doc, "volume", "double")),
    ]
    return ",\n  ".join(f"CASE WHEN {obj} THEN {expr} END AS {n}" for n, expr in cols)


def _is_object(doc: str) -> str:
    # CASE, not AND: DuckDB evaluates both sides of AND.
    return f"coalesce(CASE WHEN json_valid({doc}) THEN json_type({doc}) END = 'OBJECT', false)"


FEED = f"""feed_docs AS (
  SELECT CASE WHEN {_is_object('line')} THEN line END AS doc FROM record_lines
),
feed AS (
  SELECT {_decoded('doc', 'true')} FROM feed_docs WHERE doc IS NOT NULL
)"""

MESSAGES = f"""msgs AS (
  SELECT partition, "offset", decode(key) AS key, decode(value) AS v FROM quote_messages
),
objs AS (
  SELECT partition, "offset", key, CASE WHEN {_is_object('v')} THEN v END AS doc FROM msgs
),
decoded AS (
  SELECT partition, "offset", key, {_decoded('doc', 'doc IS NOT NULL')} FROM objs
)"""

# Record growth over feed rows: exact on the numbers as written (10 places).
def _record_growth(source: str) -> str:
    s = "(opening::DECIMAL(38,10) * 10000000000)::HUGEINT"
    e = "(closing::DECIMAL(38,10) * 10000000000)::HUGEINT"
    g = _signed_half_up(f"({e} - {s}) * 10000", s)
    return f"""
rb AS (
  SELECT company_code, company_name, min(trading_year) AS min_year, max(trading_year) AS max_year,
         min(trading_month) AS min_month, max(trading_month) AS max_month
  FROM {source} WHERE company_name IS NOT NULL GROUP BY company_code, company_name
),
rs AS (
  SELECT r.company_code, r.company_name, r.opening FROM {source} r JOIN rb
    ON r.company_code IS NOT DISTINCT FROM rb.company_code AND r.company_name = rb.company_name
  WHERE r.trading_year = rb.min_year AND r.trading_month = rb.min_month
),
re AS (
  SELECT r.company_code, r.company_name, r.closing FROM {source} r JOIN rb
    ON r.company_code IS NOT DISTINCT FROM rb.company_code AND r.company_name = rb.company_name
  WHERE r.trading_year = rb.max_year AND r.trading_month = rb.max_month
),
cand AS (
  SELECT rs.company_code, rs.company_name, {g.replace('opening', 'rs.opening').replace('closing', 're.closing')}::DOUBLE / 100 AS growth_percent
  FROM rs JOIN re ON rs.company_code IS NOT DISTINCT FROM re.company_code
   AND rs.company_name = re.company_name
)
SELECT row_number() OVER (ORDER BY growth_percent DESC NULLS LAST, company_code NULLS FIRST,
         company_name NULLS FIRST)::INT AS position, company_code, growth_percent
FROM cand ORDER BY growth_percent DESC NULLS LAST, company_code NULLS FIRST, company_name NULLS FIRST
LIMIT 10"""


def _record_sector_growth(source: str) -> str:
    def mean(x):
        return _cents_mean(x, 10)

    return f"""
rj AS (
  SELECT sector, trading_year, {mean('opening')} AS jan_c FROM {source}
  WHERE trading_month = 1 AND sector IS NOT NULL AND trading_year IS NOT NULL
  GROUP BY sector, trading_year
),
rd AS (
  SELECT sector, trading_year, {mean('closing')} AS dec_c FROM {source}
  WHERE trading_month = 12 AND sector IS NOT NULL AND trading_year IS NOT NULL
  GROUP BY sector, trading_year
)
SELECT rj.sector, rj.trading_year, (dec_c - jan_c)::DOUBLE / 100 AS growth
FROM rj JOIN rd ON rj.sector = rd.sector AND rj.trading_year = rd.trading_year"""


MONTHLY_PRICE_AVERAGES_SQL = f"""WITH {AVERAGES}
SELECT code, trading_year, trading_month, open_c::DOUBLE / 100 AS open, close_c::DOUBLE / 100 AS close,
       low_c::DOUBLE / 100 AS low, high_c::DOUBLE / 100 AS high, volume_c::DOUBLE / 100 AS volume
FROM averages"""

MONTHLY_STOCK_DATA_SQL = f"WITH {MONTHLY}\nSELECT {MONTHLY_OUT} FROM monthly"
LONDON_MONTHLY_RECORDS_SQL = MONTHLY_STOCK_DATA_SQL + "\nWHERE headquarters = 'London'"
DECEMBER_RECORDS_SQL = MONTHLY_STOCK_DATA_SQL + "\nWHERE trading_month = 12"
CLOSING_ABOVE_OPENING_SQL = MONTHLY_STOCK_DATA_SQL + "\nWHERE close_c - open_c > 0"
COMPANY_ATTRIBUTES_SQL = f"""WITH {MONTHLY}
SELECT DISTINCT company_code, company_name, headquarters, sub_industry FROM monthly"""

COMPANY_PERIOD_BOUNDS_SQL = f"WITH {GROWTH}\nSELECT * FROM bounds"

BOUNDARY_PERIOD_RECORDS_SQL = f"""WITH {GROWTH}
SELECT 'start' AS edge, {MONTHLY_OUT.replace('trading_year, trading_month, company_code, company_name', 'm.trading_year, m.trading_month, m.company_code, m.company_name')}
FROM monthly m JOIN bounds b ON m.company_code = b.company_code AND m.company_name = b.company_name
WHERE m.trading_year = b.min_year AND m.trading_month = b.min_month
UNION ALL
SELECT 'end' AS edge, {MONTHLY_OUT.replace('trading_year, trading_month, company_code, company_name', 'm.trading_year, m.trading_month, m.company_code, m.company_name')}
FROM monthly m JOIN bounds b ON m.company_code = b.company_code AND m.company_name = b.company_name
WHERE m.trading_year = b.max_year AND m.trading_month = b.max_month"""

COMPANY_GROWTH_SQL = f"""WITH {GROWTH}
SELECT company_code, company_name, open_c::DOUBLE / 100 AS start_opening,
       close_c::DOUBLE / 100 AS end_closing, growth_percent FROM growth"""

COMPANY_GROWTH_CHRONOLOGICAL_SQL = f"""WITH {CHRONO}
SELECT company_code, company_name, open_c::DOUBLE / 100 AS start_opening,
       close_c::DOUBLE / 100 AS end_closing, growth_percent FROM chrono"""

_TOP = """SELECT row_number() OVER (ORDER BY growth_percent DESC NULLS LAST, company_code, company_name)::INT
         AS position, company_code, growth_percent
FROM {src} ORDER BY growth_percent DESC NULLS LAST, company_code, company_name LIMIT 10"""

TOP_GROWTH_COMPANIES_SQL = f"WITH {GROWTH}\n" + _TOP.format(src="growth")
TOP_GROWTH_COMPANIES_CHRONOLOGICAL_SQL = f"WITH {CHRONO}\n" + _TOP.format(src="chrono")

POSITIVE_GROWTH_COMPANIES_SQL = f"""WITH {GROWTH},
attrs AS (SELECT DISTINCT company_code, company_name, headquarters, sub_industry FROM monthly)
SELECT a.headquarters, a.sub_industry, g.company_code, g.company_name, g.growth_percent
FROM growth g JOIN attrs a ON g.company_code = a.company_code AND g.company_name = a.company_name
WHERE g.close_c - g.open_c > 0"""

GROWTH_DROPPED_BY_BOUNDS_SQL = f"""WITH {CHRONO},
indep AS (
  SELECT p.company_code, p.company_name FROM periods p
  WHERE EXISTS (SELECT 1 FROM monthly m, (SELECT company_code, company_name, min(trading_year) y0,
                  min(trading_month) m0 FROM monthly GROUP BY ALL) b0
                WHERE b0.company_code = p.company_code AND b0.company_name = p.company_name
                  AND m.company_code = p.company_code AND m.company_name = p.company_name
                  AND m.trading_year = b0.y0 AND m.trading_month = b0.m0)
    AND EXISTS (SELECT 1 FROM monthly m, (SELECT company_code, company_name, max(trading_year) y1,
                  max(trading_month) m1 FROM monthly GROUP BY ALL) b1
                WHERE b1.company_code = p.company_code AND b1.company_name = p.company_name
                  AND m.company_code = p.company_code AND m.company_name = p.company_name
                  AND m.trading_year = b1.y1 AND m.trading_month = b1.m1)
)
SELECT company_code, company_name, ((fp - 1) // 12)::INT AS first_year, ((fp - 1) % 12 + 1)::INT AS first_month,
       ((lp - 1) // 12)::INT AS last_year, ((lp - 1) % 12 + 1)::INT AS last_month
FROM periods p
WHERE NOT EXISTS (SELECT 1 FROM indep i WHERE i.company_code = p.company_code AND i.company_name = p.company_name)"""

SECTOR_MONTH_AVERAGE_SQL = f"""WITH {SECTOR_MEANS}
SELECT coalesce(jan.sector, dec.sector) AS sector, coalesce(jan.trading_year, dec.trading_year) AS trading_year,
       jan_c::DOUBLE / 100 AS jan_opening, dec_c::DOUBLE / 100 AS dec_closing
FROM jan FULL OUTER JOIN dec ON jan.sector = dec.sector AND jan.trading_year = dec.trading_year"""

SECTOR_YEARLY_GROWTH_SQL = f"WITH {SECTOR_GROWTH}\nSELECT * FROM sg"
SECTOR_GROWTH_EXTREMES_SQL = f"""WITH {SECTOR_GROWTH}
SELECT sector, min(growth) AS min_growth, max(growth) AS max_growth FROM sg GROUP BY sector"""
SECTOR_WORST_YEAR_SQL = f"""WITH {SECTOR_GROWTH}
SELECT x.sector, x.trading_year, x.growth FROM sg x,
  (SELECT sector, min(growth) AS growth FROM sg GROUP BY sector) y
WHERE x.sector = y.sector AND x.growth = y.growth ORDER BY x.growth"""
SECTOR_BEST_YEAR_SQL = f"""WITH {SECTOR_GROWTH}
SELECT x.sector, x.trading_year, x.growth FROM sg x,
  (SELECT sector, max(growth) AS growth FROM sg GROUP BY sector) y
WHERE x.sector = y.sector AND x.growth = y.growth ORDER BY x.growth DESC"""
SECTOR_GROWTH_RANKED_SQL = f"""WITH {SECTOR_GROWTH}
SELECT g.sector, g.trading_year, g.growth,
  CASE WHEN g.growth IS NOT NULL THEN (1 + (SELECT count(*) FROM sg h WHERE h.sector = g.sector AND h.growth < g.growth))::INT END AS worst_rank,
  CASE WHEN g.growth IS NOT NULL THEN (1 + (SELECT count(*) FROM sg h WHERE h.sector = g.sector AND h.growth > g.growth))::INT END AS best_rank
FROM sg g"""

COUNT_LISTINGS_SQL = "SELECT count(*) AS listing_rows FROM listings"
DEDUPE_LISTINGS_BY_NAME_SQL = f"""WITH {SURPLUS}
SELECT code, name, headquarter, sector, sub_industry FROM numbered WHERE rn = 1"""
DISTINCT_LISTING_ROWS_SQL = "SELECT DISTINCT code, name, headquarter, sector, sub_industry FROM listings"
HAS_DUPLICATE_LISTINGS_SQL = """SELECT coalesce(max(n) > 1, false) AS has_duplicates
FROM (SELECT name, count(*) AS n FROM listings GROUP BY name)"""
LISTING_SURPLUS_ROWS_SQL = f"""WITH {SURPLUS}
SELECT code, name, headquarter, sector, sub_industry FROM numbered WHERE rn > 1"""
DUPLICATE_COMPANIES_SQL = f"""WITH {SURPLUS}
SELECT DISTINCT code, name, headquarter, sector, sub_industry FROM numbered WHERE rn > 1"""
ORPHAN_QUOTES_SQL = """SELECT code, count(*) AS quote_rows FROM daily_quotes q
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.code = q.code) GROUP BY code"""
LISTINGS_WITHOUT_QUOTES_SQL = """SELECT code, count(*) AS listing_rows FROM listings l
WHERE NOT EXISTS (SELECT 1 FROM daily_quotes q WHERE q.code = l.code) GROUP BY code"""
UNPARSEABLE_QUOTE_DATES_SQL = f"""SELECT code, trading_date, open, close, low, high, volume
FROM daily_quotes WHERE NOT {VALID_DATE}"""
REPEATED_QUOTE_ROWS_SQL = """SELECT code, trading_date, open, close, low, high, volume, count(*) AS copies
FROM daily_quotes GROUP BY ALL HAVING count(*) >= 2"""
QUOTE_QUALITY_SUMMARY_SQL = f"""SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE NOT {VALID_DATE}) AS bad_date_rows,
  count(*) FILTER (WHERE open IS NULL OR close IS NULL OR low IS NULL OR high IS NULL) AS null_price_rows,
  count(*) FILTER (WHERE open = 0) AS zero_open_rows,
  count(*) FILTER (WHERE coalesce(low > open, false) OR coalesce(low > close, false) OR coalesce(low > high, false)
                    OR coalesce(high < open, false) OR coalesce(high < close, false)) AS inverted_range_rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.code = q.code)) AS unlisted_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_quotes)) AS repeated_rows
FROM daily_quotes q"""

MALFORMED_RECORD_LINES_SQL = f"""SELECT file_name, line_no, line FROM record_lines
WHERE line IS NOT NULL AND trim(line, ' ') <> '' AND NOT {_is_object('line')}"""
RECORD_TOP_GROWTH_SQL = f"WITH {FEED}," + _record_growth("feed")
RECORD_SECTOR_YEARLY_GROWTH_SQL = f"WITH {FEED}," + _record_sector_growth("feed")
DECODE_MESSAGES_SQL = f"WITH {MESSAGES}\nSELECT * FROM decoded"
MALFORMED_MESSAGES_SQL = f"""SELECT partition, "offset",
  CASE WHEN value IS NULL THEN 'null_value' ELSE 'not_json_object' END AS reason,
  decode(key) AS key, decode(value) AS value
FROM quote_messages WHERE value IS NULL OR NOT {_is_object('decode(value)')}"""
MESSAGE_TOP_GROWTH_SQL = f"WITH {MESSAGES}," + _record_growth("decoded")
MESSAGE_SECTOR_YEARLY_GROWTH_SQL = f"WITH {MESSAGES}," + _record_sector_growth("decoded")

SECTOR_GROWTH_PERCENT_SQL = f"""WITH {SECTOR_MEANS}
SELECT jan.sector, jan.trading_year, jan_c::DOUBLE / 100 AS jan_opening, dec_c::DOUBLE / 100 AS dec_closing,
       {_signed_half_up('(dec_c - jan_c) * 10000', 'jan_c')}::DOUBLE / 100 AS growth_percent
FROM jan JOIN dec ON jan.sector = dec.sector AND jan.trading_year = dec.trading_year"""

LISTING_MONTHLY_RETURNS_SQL = f"""WITH {MONTHLY},
months AS (
  SELECT DISTINCT company_code, company_name, trading_year, trading_month, close_c FROM monthly
  WHERE company_name IS NOT NULL AND trading_year IS NOT NULL AND trading_month IS NOT NULL
),
lagged AS (
  SELECT *, lag(close_c) OVER (PARTITION BY company_code, company_name
                               ORDER BY trading_year, trading_month) AS prev_c
  FROM months
)
SELECT company_code, company_name, trading_year, trading_month, close_c::DOUBLE / 100 AS closing,
       prev_c::DOUBLE / 100 AS previous_closing,
       {_signed_half_up('(close_c - prev_c) * 10000', 'prev_c')}::DOUBLE / 100 AS return_percent
FROM lagged"""

QUOTE_GAP_MONTHS_SQL = f"""WITH {AVERAGES},
traded AS (
  SELECT DISTINCT code, trading_year * 12 + trading_month - 1 AS p FROM averages
  WHERE trading_year IS NOT NULL
),
spans AS (SELECT code, min(p) AS lo, max(p) AS hi FROM traded GROUP BY code),
months AS (SELECT code, unnest(range(lo, hi + 1)) AS p FROM spans)
SELECT m.code, (m.p // 12)::INT AS trading_year, (m.p % 12 + 1)::INT AS trading_month
FROM months m WHERE NOT EXISTS (SELECT 1 FROM traded t WHERE t.code = m.code AND t.p = m.p)"""

LISTING_DRAWDOWN_SQL = f"""WITH {MONTHLY},
months AS (
  SELECT DISTINCT company_code AS c, company_name AS n, trading_year * 12 + trading_month - 1 AS p, close_c
  FROM monthly
  WHERE company_name IS NOT NULL AND trading_year IS NOT NULL AND trading_month IS NOT NULL
    AND close_c IS NOT NULL
),
peaks AS (
  SELECT m.*, (SELECT max(x.close_c) FROM months x WHERE x.c = m.c AND x.n = m.n AND x.p <= m.p) AS peak_c
  FROM months m
),
peaked AS (
  SELECT m.*, (SELECT min(x.p) FROM months x WHERE x.c = m.c AND x.n = m.n AND x.p <= m.p
                AND x.close_c = m.peak_c) AS peak_p
  FROM peaks m
),
falls AS (
  SELECT *, {_signed_half_up('(close_c - peak_c) * 10000', 'peak_c')} AS dd,
         row_number() OVER (PARTITION BY c, n ORDER BY
           {_signed_half_up('(close_c - peak_c) * 10000', 'peak_c')}, p) AS rn
  FROM peaked
)
SELECT c AS company_code, n AS company_name, (peak_p // 12)::INT AS peak_year,
       (peak_p % 12 + 1)::INT AS peak_month, (p // 12)::INT AS trough_year,
       (p % 12 + 1)::INT AS trough_month, dd::DOUBLE / 100 AS drawdown_percent
FROM falls WHERE rn = 1"""

RECORD_FEED_LATENESS_SQL = f"""WITH feed_docs AS (
  SELECT file_name, arrived_at, line, {_is_object('line')} AS obj,
         line IS NOT NULL AND trim(line, ' ') <> '' AS non_blank
  FROM record_lines
),
periods AS (
  SELECT *, CASE WHEN obj THEN {_field('line', 'trading_year', 'int')} * 12
                              + {_field('line', 'trading_month', 'int')} END AS period
  FROM (SELECT *, CASE WHEN obj THEN line END AS doc FROM feed_docs)
),
latest AS (SELECT file_name, max(period) AS latest FROM periods GROUP BY file_name)
SELECT p.file_name,
  count(*) FILTER (WHERE obj) AS records,
  count(*) FILTER (WHERE obj AND period < l.latest) AS late_records,
  count(*) FILTER (WHERE non_blank AND EXISTS (
    SELECT 1 FROM record_lines e WHERE e.line = p.line AND e.arrived_at < p.arrived_at)) AS resent_lines,
  count(*) FILTER (WHERE non_blank AND NOT obj) AS malformed_lines
FROM periods p JOIN latest l ON p.file_name = l.file_name
GROUP BY p.file_name"""

MESSAGE_DELIVERY_AUDIT_SQL = f"""WITH m AS (
  SELECT topic, partition, "offset", key, value, timestamp,
         {_is_object('decode(value)')} AS obj,
         max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM quote_messages
),
r AS (
  SELECT topic, partition, sum(n - 1) AS retries
  FROM (SELECT topic, partition, key, value, count(*) AS n FROM quote_messages
        WHERE value IS NOT NULL GROUP BY topic, partition, key, value)
  GROUP BY topic, partition
)
SELECT m.topic, m.partition, count(*) AS messages,
  count(*) FILTER (WHERE key IS NULL) AS null_keys,
  count(*) FILTER (WHERE value IS NULL) AS tombstones,
  count(*) FILTER (WHERE value IS NOT NULL AND NOT obj) AS malformed_values,
  coalesce(any_value(r.retries), 0)::BIGINT AS retries,
  count(*) FILTER (WHERE timestamp < earlier) AS late_timestamps
FROM m LEFT JOIN r ON m.topic = r.topic AND m.partition = r.partition
GROUP BY m.topic, m.partition"""

SECTOR_MONTHLY_BREADTH_SQL = f"""WITH {MONTHLY}
SELECT sector, trading_year, trading_month,
  count(DISTINCT company_code) FILTER (WHERE close_c > open_c) AS advancing,
  count(DISTINCT company_code) FILTER (WHERE close_c < open_c) AS declining,
  count(DISTINCT company_code) FILTER (WHERE close_c = open_c) AS unchanged
FROM monthly
WHERE sector IS NOT NULL AND trading_year IS NOT NULL AND trading_month IS NOT NULL
  AND open_c IS NOT NULL AND close_c IS NOT NULL
GROUP BY sector, trading_year, trading_month"""

SECTOR_ROLLING_GROWTH_SQL = f"""WITH {MONTHLY},
sm AS (
  SELECT sector, trading_year, trading_month, trading_year * 12 + trading_month - 1 AS p,
         {_half_up('sum(close_c)', 'count(close_c)')} AS c
  FROM monthly WHERE sector IS NOT NULL AND trading_year IS NOT NULL AND trading_month IS NOT NULL
  GROUP BY sector, trading_year, trading_month
)
SELECT a.sector, a.trading_year, a.trading_month, a.c::DOUBLE / 100 AS mean_closing,
       b.c::DOUBLE / 100 AS year_ago_closing, (a.c - b.c)::DOUBLE / 100 AS change,
       {_signed_half_up('(a.c - b.c) * 10000', 'b.c')}::DOUBLE / 100 AS change_percent
FROM sm a LEFT JOIN sm b ON a.sector = b.sector AND b.p = a.p - 12"""

YEARLY_TRADING_RANGE_SQL = f"""WITH q AS (
  SELECT code, CASE WHEN {VALID_DATE} THEN try_strptime(trading_date, '%d/%m/%Y')::DATE END AS d,
         CASE WHEN NOT isnan(low) THEN low END AS low, CASE WHEN NOT isnan(high) THEN high END AS high
  FROM daily_quotes
),
y AS (
  SELECT code, year(d)::INT AS trading_year, min(low) AS lo, max(high) AS hi
  FROM q WHERE d IS NOT NULL GROUP BY code, year(d)
),
u AS (
  SELECT *, (lo::DECIMAL(38,6) * 1000000)::HUGEINT AS lo_u, (hi::DECIMAL(38,6) * 1000000)::HUGEINT AS hi_u
  FROM y
)
SELECT code, trading_year, lo AS year_low,
  (SELECT min(x.d) FROM q x WHERE x.code = u.code AND year(x.d) = u.trading_year
     AND x.low::DECIMAL(38,6) = u.lo::DECIMAL(38,6)) AS low_date,
  hi AS year_high,
  (SELECT min(x.d) FROM q x WHERE x.code = u.code AND year(x.d) = u.trading_year
     AND x.high::DECIMAL(38,6) = u.hi::DECIMAL(38,6)) AS high_date,
  {_signed_half_up('(hi_u - lo_u) * 10000', 'lo_u')}::DOUBLE / 100 AS range_percent
FROM u"""

LISTING_YEARLY_RETURNS_SQL = f"""WITH {MONTHLY},
m AS (
  SELECT * FROM monthly
  WHERE company_name IS NOT NULL AND trading_year IS NOT NULL AND trading_month IS NOT NULL
),
y AS (
  SELECT company_code, company_name, trading_year, min(trading_month) AS fm, max(trading_month) AS lm
  FROM m GROUP BY company_code, company_name, trading_year
),
o AS (
  SELECT DISTINCT y.company_code, y.company_name, y.trading_year, y.fm, y.lm, m.open_c FROM y JOIN m
    ON m.company_code = y.company_code AND m.company_name = y.company_name
   AND m.trading_year = y.trading_year AND m.trading_month = y.fm
),
c AS (
  SELECT DISTINCT y.company_code, y.company_name, y.trading_year, m.close_c FROM y JOIN m
    ON m.company_code = y.company_code AND m.company_name = y.company_name
   AND m.trading_year = y.trading_year AND m.trading_month = y.lm
)
SELECT o.company_code, o.company_name, o.trading_year, fm AS first_month, lm AS last_month,
       open_c::DOUBLE / 100 AS opening, close_c::DOUBLE / 100 AS closing,
       {GROWTH_PCT}::DOUBLE / 100 AS growth_percent
FROM o JOIN c ON o.company_code = c.company_code AND o.company_name = c.company_name
 AND o.trading_year = c.trading_year"""

CLOSINGS = f"""{MONTHLY},
closings AS (
  SELECT DISTINCT sector, company_code, trading_year * 12 + trading_month - 1 AS p, close_c
  FROM monthly WHERE trading_year IS NOT NULL AND trading_month IS NOT NULL AND close_c > 0
)"""

SECTOR_PRICE_INDEX_SQL = f"""WITH {CLOSINGS},
months AS (
  SELECT sector, p, count(*) AS tickers, lag(p) OVER (PARTITION BY sector ORDER BY p) AS q
  FROM closings WHERE sector IS NOT NULL GROUP BY sector, p
),
links AS (
  SELECT m.sector, m.p, count(*) AS common, sum(a.close_c)::DOUBLE / sum(b.close_c)::DOUBLE AS change
  FROM months m JOIN closings a ON a.sector = m.sector AND a.p = m.p
  JOIN closings b ON b.sector = m.sector AND b.p = m.q AND b.company_code = a.company_code
  GROUP BY m.sector, m.p
)
SELECT m.sector, (m.p // 12)::INT AS trading_year, (m.p % 12 + 1)::INT AS trading_month, tickers,
       coalesce(common, 0) AS common_tickers,
       product(CASE WHEN q IS NULL THEN 100 ELSE coalesce(change, 1) END)
         OVER (PARTITION BY m.sector ORDER BY m.p) AS index_value
FROM months m LEFT JOIN links l ON l.sector = m.sector AND l.p = m.p"""

LISTING_MARKET_BETA_SQL = f"""WITH {CLOSINGS},
tickers AS (SELECT DISTINCT company_code, p, close_c FROM closings),
returns AS (
  SELECT a.company_code, a.p, a.close_c::DOUBLE / b.close_c::DOUBLE - 1 AS gain
  FROM tickers a JOIN tickers b ON a.company_code = b.company_code AND a.p = b.p + 1
),
market AS (SELECT p, avg(gain) AS market FROM returns GROUP BY p)
SELECT company_code, count(*) AS months,
       CASE WHEN count(*) > 1 AND min(market) < max(market) THEN regr_slope(gain, market) END AS beta
FROM returns JOIN market USING (p) GROUP BY company_code"""

def _level_growth(level: str, columns: str, keys: str) -> str:
    jan, dec = "FILTER (WHERE trading_month = 1)", "FILTER (WHERE trading_month = 12)"
    return f"""SELECT '{level}' AS level, {columns}, trading_year,
  {_half_up(f"(sum(open_c) {jan})", f"count(open_c) {jan}")} AS jan_c,
  {_half_up(f"(sum(close_c) {dec})", f"count(close_c) {dec}")} AS dec_c
FROM monthly WHERE trading_year IS NOT NULL GROUP BY {keys}
HAVING count(*) {jan} > 0 AND count(*) {dec} > 0"""


INDUSTRY_GROWTH_REPORT_SQL = f"""WITH {MONTHLY},
levels AS (
  {_level_growth("sub_industry", "sector, sub_industry", "sector, sub_industry, trading_year")}
  UNION ALL {_level_growth("sector", "sector, NULL", "sector, trading_year")}
  UNION ALL {_level_growth("market", "NULL, NULL", "trading_year")}
)
SELECT level, sector, sub_industry, trading_year, jan_c::DOUBLE / 100 AS jan_opening,
       dec_c::DOUBLE / 100 AS dec_closing, (dec_c - jan_c)::DOUBLE / 100 AS growth
FROM levels"""

MEASURE_CENTS = {"opening": "open_c", "closing": "close_c", "low": "low_c", "high": "high_c", "volume": "volume_c"}
DIFFERING = ", ".join(
    f"CASE WHEN NOT coalesce(round({m}::DECIMAL(30,10), 2) * 100 = {c}, {m} IS NULL AND {c} IS NULL) THEN '{m}' END"
    for m, c in MEASURE_CENTS.items())

MONTHLY_RECORD_RECONCILIATION_SQL = f"""WITH {MESSAGES}, {MONTHLY},
published AS (
  SELECT company_code, trading_year, trading_month, opening, closing, low, high, volume, 1 AS p,
         row_number() OVER (PARTITION BY company_code, trading_year, trading_month
                            ORDER BY m.timestamp DESC, m.partition DESC, m."offset" DESC) AS place
  FROM decoded d JOIN quote_messages m ON d.partition = m.partition AND d."offset" = m."offset"
  WHERE company_code IS NOT NULL AND trading_year IS NOT NULL AND trading_month IS NOT NULL
),
computed AS (
  SELECT DISTINCT company_code, trading_year, trading_month, {", ".join(MEASURE_CENTS.values())}, 1 AS c
  FROM monthly WHERE trading_year IS NOT NULL AND trading_month IS NOT NULL
),
compared AS (
  SELECT company_code, trading_year, trading_month, p, c, list_filter([{DIFFERING}], lambda x: x IS NOT NULL) AS found
  FROM (SELECT * FROM published WHERE place = 1) FULL JOIN computed USING (company_code, trading_year, trading_month)
)
SELECT company_code, trading_year, trading_month,
       CASE WHEN c IS NULL THEN 'only_published' WHEN p IS NULL THEN 'only_computed'
            WHEN len(found) = 0 THEN 'equal' ELSE 'different' END AS status,
       CASE WHEN c IS NULL OR p IS NULL THEN []::VARCHAR[] ELSE found END AS differing
FROM compared"""

WEEKLY_MESSAGE_COUNTS_SQL = """WITH m AS (
  SELECT timestamp AS t, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM quote_messages
)
SELECT date_trunc('week', t)::DATE AS week_start,
       count(*) FILTER (WHERE NOT coalesce(t + INTERVAL 168 HOUR < reached, false)) AS on_time,
       count(*) FILTER (WHERE t + INTERVAL 168 HOUR < reached) AS late
FROM m GROUP BY week_start"""

RECORD_LAST_PUBLISHED_SQL = f"""WITH {MESSAGES},
sent AS (
  SELECT d.*, m.timestamp AS at, row_number() OVER (PARTITION BY company_code, m.timestamp
                                                    ORDER BY d.partition DESC, d."offset" DESC) AS place
  FROM decoded d JOIN quote_messages m ON d.partition = m.partition AND d."offset" = m."offset"
  WHERE company_code IS NOT NULL
),
docs AS (
  SELECT file_name, line_no, arrived_at, CASE WHEN {_is_object('line')} THEN line END AS doc FROM record_lines
),
found AS (
  SELECT file_name, line_no, arrived_at, {_field('doc', 'company_code', 'text')} AS company_code,
         {_field('doc', 'trading_year', 'int')} AS trading_year, {_field('doc', 'trading_month', 'int')} AS trading_month,
         {_field('doc', 'closing', 'double')} AS closing
  FROM docs
)
SELECT r.file_name, r.line_no, r.company_code, r.trading_year, r.trading_month, r.closing, s.partition, s."offset",
       s.at AS published_at, s.trading_year AS published_year, s.trading_month AS published_month, s.closing AS published_closing
FROM found r ASOF LEFT JOIN (SELECT * FROM sent WHERE place = 1) s ON r.company_code = s.company_code AND r.arrived_at >= s.at
WHERE r.company_code IS NOT NULL"""

COMPANY_ATTRIBUTE_HISTORY_SQL = f"""WITH {MESSAGES},
sent AS (
  SELECT company_code, m.timestamp AS sent_at, d.partition AS p, d."offset" AS o,
         last_value(company_name IGNORE NULLS) OVER w AS company_name, last_value(headquarters IGNORE NULLS) OVER w AS headquarters,
         last_value(sector IGNORE NULLS) OVER w AS sector, last_value(sub_industry IGNORE NULLS) OVER w AS sub_industry
  FROM decoded d JOIN quote_messages m ON d.partition = m.partition AND d."offset" = m."offset"
  WHERE company_code IS NOT NULL
  WINDOW w AS (PARTITION BY company_code ORDER BY m.timestamp, d.partition, d."offset" ROWS UNBOUNDED PRECEDING)
),
compared AS (
  SELECT *, lag(attributes) OVER (PARTITION BY company_code ORDER BY sent_at, p, o) AS before
  FROM (SELECT *, [company_name, headquarters, sector, sub_industry]::VARCHAR AS attributes FROM sent)
)
SELECT company_code, row_number() OVER w AS version, company_name, headquarters, sector, sub_industry,
       sent_at AS valid_from, lead(sent_at) OVER w AS valid_to
FROM compared WHERE before IS NULL OR attributes <> before
WINDOW w AS (PARTITION BY company_code ORDER BY sent_at, p, o)"""

LISTING_PEERS_SQL = f"""WITH spans AS (
  SELECT code, min(try_strptime(trading_date, '%d/%m/%Y')::DATE) AS a, max(try_strptime(trading_date, '%d/%m/%Y')::DATE) AS b
  FROM daily_quotes WHERE {VALID_DATE} GROUP BY code
),
listed AS (
  SELECT DISTINCT sub_industry, code, a, b FROM listings JOIN spans USING (code) WHERE sub_industry IS NOT NULL
),
pairs AS (
  SELECT l.sub_industry, l.code, r.code AS peer, least(l.b, r.b) - greatest(l.a, r.a) + 1 AS days
  FROM listed l JOIN listed r ON l.sub_industry = r.sub_industry AND l.code <> r.code AND l.a <= r.b AND r.a <= l.b
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY sub_industry, code) AS peers,
         row_number() OVER (PARTITION BY sub_industry, code ORDER BY days DESC, peer) AS place
  FROM pairs
)
SELECT l.sub_industry, l.code AS company_code, a AS first_day, b AS last_day, coalesce(peers, 0) AS peers,
       peer AS closest_peer, coalesce(days, 0)::INT AS shared_days
FROM listed l LEFT JOIN ranked r ON l.sub_industry = r.sub_industry AND l.code = r.code AND place = 1"""

MOVING_AVERAGE_CROSSINGS_SQL = f"""WITH daily AS (
  SELECT code, try_strptime(trading_date, '%d/%m/%Y')::DATE AS d,
         {_half_up("sum((close::DECIMAL(38,6) * 1000000)::HUGEINT)", "100 * count(close)")} AS units
  FROM daily_quotes WHERE {VALID_DATE} AND close IS NOT NULL GROUP BY ALL
),
sums AS (
  SELECT code, d, row_number() OVER (PARTITION BY code ORDER BY d) AS n,
         sum(units) OVER (PARTITION BY code ORDER BY d ROWS 49 PRECEDING) AS s,
         sum(units) OVER (PARTITION BY code ORDER BY d ROWS 199 PRECEDING) AS l
  FROM daily
),
signs AS (
  SELECT *, sign(4 * s - l) AS now, lag(sign(4 * s - l)) OVER (PARTITION BY code ORDER BY d) AS before
  FROM sums WHERE n >= 200 AND 4 * s <> l
)
SELECT code, d AS trading_date, CASE WHEN now > 0 THEN 'up' ELSE 'down' END AS signal,
       s::DOUBLE / 500000 AS short_average, l::DOUBLE / 2000000 AS long_average
FROM signs WHERE now <> before"""

LISTING_YEARLY_VOLATILITY_SQL = f"""WITH {MONTHLY},
months AS (
  SELECT DISTINCT company_code, company_name, trading_year, trading_year * 12 + trading_month AS p, close_c::DOUBLE / 100 AS price
  FROM monthly WHERE company_name IS NOT NULL AND trading_year IS NOT NULL AND trading_month IS NOT NULL AND close_c IS NOT NULL
),
returns AS (
  SELECT company_code, company_name, trading_year,
         (price - lag(price) OVER w) * 100 / nullif(lag(price) OVER w, 0) AS gain
  FROM months WINDOW w AS (PARTITION BY company_code, company_name ORDER BY p)
)
SELECT company_code, company_name, trading_year, count(gain) AS returns, stddev_samp(gain) AS volatility
FROM returns GROUP BY company_code, company_name, trading_year"""

TOP_GROWTH_FOLLOW_UP_SQL = f"""WITH {MONTHLY},
months AS (
  SELECT DISTINCT company_code, trading_year AS y, trading_month AS m, open_c, close_c
  FROM monthly WHERE trading_year IS NOT NULL AND trading_month IS NOT NULL
),
ends AS (SELECT company_code, y, min(m) AS first, max(m) AS last FROM months GROUP BY company_code, y),
yearly AS (
  SELECT e.company_code, e.y, {_signed_half_up('(b.close_c - a.open_c) * 10000', 'a.open_c')} AS g
  FROM ends e JOIN months a ON a.company_code = e.company_code AND a.y = e.y AND a.m = e.first
  JOIN months b ON b.company_code = e.company_code AND b.y = e.y AND b.m = e.last
),
known AS (SELECT *, row_number() OVER (PARTITION BY y ORDER BY g DESC, company_code) AS place FROM yearly WHERE g IS NOT NULL)
SELECT k.y AS trading_year, (SELECT count(*) FROM known p WHERE p.y = k.y - 1 AND p.place <= 10)::INT AS picks,
       count(p.g)::INT AS followed, {_half_up('sum(k.g) FILTER (WHERE p.g IS NOT NULL)', 'count(p.g)')}::DOUBLE / 100 AS picks_growth,
       {_half_up('sum(k.g)', 'count(*)')}::DOUBLE / 100 AS all_growth
FROM known k LEFT JOIN known p ON p.company_code = k.company_code AND p.y = k.y - 1 AND p.place <= 10
GROUP BY k.y HAVING picks > 0"""

DUCKDB_SQL: dict[str, str] = {
    "company_attribute_history": COMPANY_ATTRIBUTE_HISTORY_SQL,
    "listing_peers": LISTING_PEERS_SQL,
    "moving_average_crossings": MOVING_AVERAGE_CROSSINGS_SQL,
    "record_last_published": RECORD_LAST_PUBLISHED_SQL,
    "listing_yearly_volatility": LISTING_YEARLY_VOLATILITY_SQL,
    "top_growth_follow_up": TOP_GROWTH_FOLLOW_UP_SQL,
    "monthly_record_reconciliation": MONTHLY_RECORD_RECONCILIATION_SQL,
    "industry_growth_report": INDUSTRY_GROWTH_REPORT_SQL,
    "listing_market_beta": LISTING_MARKET_BETA_SQL,
    "listing_yearly_returns": LISTING_YEARLY_RETURNS_SQL,
    "yearly_trading_range": YEARLY_TRADING_RANGE_SQL,
    "sector_rolling_growth": SECTOR_ROLLING_GROWTH_SQL,
    "sector_monthly_breadth": SECTOR_MONTHLY_BREADTH_SQL,
    "message_delivery_audit": MESSAGE_DELIVERY_AUDIT_SQL,
    "record_feed_lateness": RECORD_FEED_LATENESS_SQL,
    "listing_drawdown": LISTING_DRAWDOWN_SQL,
    "quote_gap_months": QUOTE_GAP_MONTHS_SQL,
    "sector_growth_percent": SECTOR_GROWTH_PERCENT_SQL,
    "listing_monthly_returns": LISTING_MONTHLY_RETURNS_SQL,
    "monthly_price_averages": MONTHLY_PRICE_AVERAGES_SQL,
    "monthly_stock_data": MONTHLY_STOCK_DATA_SQL,
    "london_monthly_records": LONDON_MONTHLY_RECORDS_SQL,
    "december_records": DECEMBER_RECORDS_SQL,
    "closing_above_opening": CLOSING_ABOVE_OPENING_SQL,
    "company_attributes": COMPANY_ATTRIBUTES_SQL,
    "company_period_bounds": COMPANY_PERIOD_BOUNDS_SQL,
    "boundary_period_records": BOUNDARY_PERIOD_RECORDS_SQL,
    "company_growth": COMPANY_GROWTH_SQL,
    "company_growth_chronological": COMPANY_GROWTH_CHRONOLOGICAL_SQL,
    "top_growth_companies": TOP_GROWTH_COMPANIES_SQL,
    "top_growth_companies_chronological": TOP_GROWTH_COMPANIES_CHRONOLOGICAL_SQL,
    "positive_growth_companies": POSITIVE_GROWTH_COMPANIES_SQL,
    "growth_dropped_by_bounds": GROWTH_DROPPED_BY_BOUNDS_SQL,
    "sector_month_average": SECTOR_MONTH_AVERAGE_SQL,
    "sector_yearly_growth": SECTOR_YEARLY_GROWTH_SQL,
    "sector_growth_extremes": SECTOR_GROWTH_EXTREMES_SQL,
    "sector_worst_year": SECTOR_WORST_YEAR_SQL,
    "sector_best_year": SECTOR_BEST_YEAR_SQL,
    "sector_growth_ranked": SECTOR_GROWTH_RANKED_SQL,
    "count_listings": COUNT_LISTINGS_SQL,
    "dedupe_listings_by_name": DEDUPE_LISTINGS_BY_NAME_SQL,
    "distinct_listing_rows": DISTINCT_LISTING_ROWS_SQL,
    "has_duplicate_listings": HAS_DUPLICATE_LISTINGS_SQL,
    "listing_surplus_rows": LISTING_SURPLUS_ROWS_SQL,
    "duplicate_companies": DUPLICATE_COMPANIES_SQL,
    "orphan_quotes": ORPHAN_QUOTES_SQL,
    "listings_without_quotes": LISTINGS_WITHOUT_QUOTES_SQL,
    "unparseable_quote_dates": UNPARSEABLE_QUOTE_DATES_SQL,
    "repeated_quote_rows": REPEATED_QUOTE_ROWS_SQL,
    "quote_quality_summary": QUOTE_QUALITY_SUMMARY_SQL,
    "record_top_growth": RECORD_TOP_GROWTH_SQL,
    "record_sector_yearly_growth": RECORD_SECTOR_YEARLY_GROWTH_SQL,
    "decode_messages": DECODE_MESSAGES_SQL,
    "message_top_growth": MESSAGE_TOP_GROWTH_SQL,
    "message_sector_yearly_growth": MESSAGE_SECTOR_YEARLY_GROWTH_SQL,
    "message_round_trip": MONTHLY_STOCK_DATA_SQL,
}
