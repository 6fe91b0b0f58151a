"""DuckDB SQL stating what the deterministic jobs return, to check the Spark code.

Each statement reads the input tables registered as DuckDB views under their own
names and computes a job's result independently of the Spark plans. Shared stages
(clean sales, certificates, postcode lookup, enriched sales, nearest certificate) are
common table expressions reused by several statements. ``queries()`` maps job names to
statements.
"""

from __future__ import annotations


def _nulled(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^\\s*$') THEN NULL ELSE {col} END"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _number(expr: str) -> str:
    s = _strip(expr)
    return f"CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST({s} AS DOUBLE) END"


_SALES_TEXT = (
    "transaction_id", "price", "date_of_transfer", "postcode", "property_type", "old_new", "duration", "paon", "saon",
    "street", "locality", "town_city", "district", "county", "ppd_category", "record_status",
)

CLEAN_SALES_COLUMNS = (
    "transaction_id, price, date_of_transfer, postcode, property_type, duration, paon, saon, street, locality, "
    "town_city, district, county, year, month, quarter, is_new_build, property_type_label, duration_label, "
    "postcode_area, postcode_nospace"
)

# Clean standard sales: additions of a valid type, price and ISO date, with a postcode.
CLEAN_SALES_CTE = f"""
sales_raw AS (
  SELECT {", ".join(f"{_nulled(c)} AS {c}" for c in _SALES_TEXT)}, file_year FROM price_paid
),
sales_typed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches(price, '^[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(price AS DOUBLE) END AS price,
    CASE WHEN regexp_matches(date_of_transfer, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([ T].*)?$')
         THEN TRY_CAST(substr(date_of_transfer, 1, 10) AS DATE) END AS date_of_transfer,
    CASE WHEN regexp_matches(upper({_strip("postcode")}), '^\\s*$') THEN NULL ELSE upper({_strip("postcode")}) END AS postcode
  ) FROM sales_raw
),
clean_sales AS (
  SELECT transaction_id, price, date_of_transfer, postcode, property_type, duration, paon, saon, street, locality,
         town_city, district, county,
         CAST(year(date_of_transfer) AS INTEGER) AS year,
         CAST(month(date_of_transfer) AS INTEGER) AS month,
         CAST(quarter(date_of_transfer) AS INTEGER) AS quarter,
         CAST(CASE WHEN old_new = 'Y' THEN 1 ELSE 0 END AS TINYINT) AS is_new_build,
         CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-Detached' WHEN 'T' THEN 'Terraced'
              WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' END AS property_type_label,
         CASE duration WHEN 'F' THEN 'Freehold' WHEN 'L' THEN 'Leasehold' WHEN 'U' THEN 'Unknown' END AS duration_label,
         NULLIF(regexp_extract(postcode, '^[A-Z]{{1,2}}'), '') AS postcode_area,
         replace(postcode, ' ', '') AS postcode_nospace
  FROM sales_typed
  WHERE ppd_category = 'A' AND record_status = 'A' AND property_type IN ('D', 'S', 'T', 'F', 'O')
    AND price BETWEEN 10000 AND 50000000 AND date_of_transfer IS NOT NULL AND postcode IS NOT NULL
)"""

_CERT_TEXT = (
    "lmk_key", "address1", "address2", "address3", "postcode", "lodgement_date", "current_energy_rating",
    "current_energy_efficiency", "total_floor_area", "number_habitable_rooms", "construction_age_band",
    "property_type", "built_form", "tenure",
)

# Clean certificates, the latest per postcode and address (ties by smallest key).
CERTIFICATES_CTE = f"""
cert_raw AS (
  SELECT {", ".join(f"{_nulled(c)} AS {c}" for c in _CERT_TEXT)} FROM epc_certificates
),
cert_typed AS (
  SELECT replace(pc, ' ', '') AS postcode_nospace,
         upper({_strip("concat_ws(' ', coalesce(address1, ''), coalesce(address2, ''), coalesce(address3, ''))")}) AS epc_address,
         lmk_key, address1, address2, address3, pc AS postcode,
         CASE WHEN regexp_matches(lodgement_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(lodgement_date AS DATE) END AS lodgement_date,
         current_energy_rating AS energy_rating,
         {_number("current_energy_efficiency")} AS energy_efficiency_score,
         {_number("total_floor_area")} AS floor_area,
         {_number("number_habitable_rooms")} AS num_rooms,
         construction_age_band, property_type, built_form, tenure
  FROM (SELECT *, CASE WHEN regexp_matches(upper({_strip("postcode")}), '^\\s*$') THEN NULL ELSE upper({_strip("postcode")}) END AS pc FROM cert_raw)
),
certificates AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY postcode_nospace, epc_address ORDER BY lodgement_date DESC, lmk_key) AS rn
    FROM cert_typed
    WHERE postcode IS NOT NULL AND lodgement_date IS NOT NULL AND floor_area BETWEEN 10 AND 1000
  ) WHERE rn = 1
)"""

# English postcodes with region and district; the first directory line per postcode.
LOOKUP_CTE = f"""
lookup AS (
  SELECT postcode_nospace, postcode, region_code, region_name, laua, lat, long FROM (
    SELECT replace(upper({_strip("pcds")}), ' ', '') AS postcode_nospace, upper({_strip("pcds")}) AS postcode,
           r.region_code, r.region_name, d.lad25cd AS laua, d.lat, d.long,
           row_number() OVER (PARTITION BY replace(upper({_strip("pcds")}), ' ', '') ORDER BY d.line_no) AS rn
    FROM postcode_directory d JOIN region_codes r ON d.rgn25cd = r.region_code
    WHERE d.ctry25cd = 'E92000001'
  ) WHERE rn = 1
)"""

# Sales joined to the lookup; the regional and macro columns are not needed by the checks that use it.
REGION_SALES_CTE = """
region_sales AS (
  SELECT s.*, l.region_code, l.region_name, l.laua, l.lat, l.long, row_number() OVER () AS sale_row
  FROM clean_sales s JOIN lookup l USING (postcode_nospace)
)"""

# Each sale row from 2015 with its nearest-dated certificate of the same postcode and house number.
NEAREST_CTE = """
numbered_sales AS (
  SELECT *, NULLIF(regexp_extract(regexp_replace(paon, '^\\s+|\\s+$', '', 'g'), '^[0-9]+'), '') AS num
  FROM region_sales WHERE year >= 2015
),
numbered_certs AS (
  SELECT *, NULLIF(regexp_extract(epc_address, '[0-9]+'), '') AS num FROM certificates
),
candidates AS (
  SELECT s.sale_row, s.transaction_id, c.lmk_key, c.lodgement_date,
         CAST(date_diff('day', s.date_of_transfer, c.lodgement_date) AS INTEGER) AS gap_days,
         c.floor_area, c.num_rooms, c.energy_rating, c.energy_efficiency_score, c.construction_age_band
  FROM numbered_sales s JOIN numbered_certs c ON s.postcode_nospace = c.postcode_nospace AND s.num = c.num
  WHERE s.num IS NOT NULL AND abs(date_diff('day', s.date_of_transfer, c.lodgement_date)) <= 730
),
nearest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_row ORDER BY abs(gap_days), lodgement_date, lmk_key) AS rn FROM candidates
  ) WHERE rn = 1
),
matched_sales AS (
  SELECT s.*, n.lmk_key, n.gap_days FROM region_sales s LEFT JOIN nearest n USING (sale_row)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


INGEST_PRICE_PAID_SQL = _with(CLEAN_SALES_CTE) + f"\nSELECT {CLEAN_SALES_COLUMNS} FROM clean_sales"

INGEST_CERTIFICATES_SQL = _with(CERTIFICATES_CTE) + "\nSELECT * FROM certificates"

BUILD_POSTCODE_LOOKUP_SQL = _with(LOOKUP_CTE) + "\nSELECT * FROM lookup"

DISTRICT_INDICATORS_SQL = f"""
SELECT measure, geography_code AS laua,
       CASE WHEN regexp_matches({_strip("obs_date")}, '^[0-9]{{1,9}}$') THEN CAST({_strip("obs_date")} AS INTEGER) END AS year,
       {_number("obs_value")} AS value
FROM district_indicators
WHERE regexp_matches({_strip("obs_date")}, '^[0-9]{{1,9}}$') AND {_number("obs_value")} IS NOT NULL"""

CENSUS_CONTROLS_SQL = f"""
WITH obs AS (
  SELECT o.*, lower(c2021_tenure_9_name) AS label, {_number("obs_value")} AS v
  FROM census_obs o JOIN (SELECT DISTINCT region_name FROM region_codes) r ON o.geography_name = r.region_name
)
SELECT geography_name AS region_name,
       arg_max(v, row_no) FILTER (WHERE feed = 'population') AS census_population_2021,
       arg_max(v, row_no) FILTER (WHERE feed = 'tenure' AND (contains(label, 'owned') OR contains(label, 'owner'))) AS owner_occupier_pct,
       arg_max(v, row_no) FILTER (WHERE feed = 'tenure' AND NOT (contains(label, 'owned') OR contains(label, 'owner'))
                                  AND (contains(label, 'private rented') OR contains(label, 'private rental'))) AS private_rental_pct
FROM obs GROUP BY geography_name"""

_DAY_FIRST = f"""COALESCE(
  CASE WHEN regexp_matches({_strip("f[1]")}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN TRY_STRPTIME({_strip("f[1]")}, '%d/%m/%Y')::DATE END,
  CASE WHEN regexp_matches({_strip("f[1]")}, '^[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}$') THEN TRY_STRPTIME({_strip("f[1]")}, '%d %b %Y')::DATE END)"""

DATED_SERIES_SQL = f"""
WITH s AS (SELECT * FROM series_lines WHERE series_id IN ('policy_rate', 'mortgage_approvals')),
h AS (SELECT series_id, min(line_no) AS header_line FROM s WHERE regexp_matches({_strip("line")}, '^"?Date') GROUP BY series_id),
f AS (SELECT s.series_id, string_split(replace(line, '"', ''), ',') AS f FROM s JOIN h USING (series_id) WHERE line_no > header_line),
p AS (SELECT series_id, {_DAY_FIRST} AS obs_date, {_number("f[2]")} AS value FROM f WHERE len(f) = 2)
SELECT series_id, obs_date, value, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month
FROM p WHERE obs_date IS NOT NULL AND value IS NOT NULL"""

def _UNQUOTE(e: str) -> str:
    return _strip(f"regexp_replace({_strip(e)}, '^\"|\"$', '', 'g')")

PERIOD_SERIES_SQL = f"""
WITH f AS (
  SELECT series_id, string_split(line, ',') AS f FROM series_lines
  WHERE series_id IN ('consumer_prices', 'weekly_earnings')
),
p AS (
  SELECT series_id,
         CASE WHEN regexp_matches({_UNQUOTE("f[1]")}, '^[0-9]{{4}} [A-Za-z]{{3}}$')
              THEN TRY_STRPTIME(substr({_UNQUOTE("f[1]")}, 1, 5) || upper(substr({_UNQUOTE("f[1]")}, 6, 1)) || lower(substr({_UNQUOTE("f[1]")}, 7, 2)), '%Y %b')::DATE END AS period_date,
         {_number(_UNQUOTE("f[2]"))} AS value
  FROM f WHERE len(f) = 2 AND regexp_matches({_UNQUOTE("f[1]")}, '^[0-9]{{4}}')
)
SELECT series_id, period_date, value, CAST(year(period_date) AS INTEGER) AS year, CAST(month(period_date) AS INTEGER) AS month,
       (value / NULLIF(lag(value, 12) OVER (PARTITION BY series_id ORDER BY period_date), 0) - 1) * 100 AS yoy_pct
FROM p WHERE period_date IS NOT NULL AND value IS NOT NULL"""

CERTIFICATE_CANDIDATES_SQL = (
    _with(CLEAN_SALES_CTE, CERTIFICATES_CTE, LOOKUP_CTE, REGION_SALES_CTE, NEAREST_CTE)
    + "\nSELECT transaction_id, lmk_key, gap_days FROM candidates"
)

REGION_QUARTER_PRICE_COVERAGE_SQL = (
    _with(CLEAN_SALES_CTE, CERTIFICATES_CTE, LOOKUP_CTE, REGION_SALES_CTE, NEAREST_CTE)
    + """
SELECT year, quarter, region_name, make_date(year, quarter * 3, 1) AS quarter_date, count(*) AS n_sales,
       median(price) AS median_price, count(lmk_key) AS n_matched, count(lmk_key) / count(*) AS coverage
FROM matched_sales WHERE year >= 2015 AND region_name IS NOT NULL GROUP BY year, quarter, region_name"""
)

# Each sale row from 2015 with the certificate of its postcode, within 730 days, whose address
# is closest by edit distance (at most a fifth of the longer address).
FUZZY_CTE = f"""
fuzzy_sales AS (
  SELECT sale_row, transaction_id, postcode_nospace, date_of_transfer,
         regexp_replace(upper(concat_ws(' ', saon, paon, street)), ' +', ' ', 'g') AS sale_address
  FROM region_sales WHERE year >= 2015
),
fuzzy_certs AS (
  SELECT lmk_key, postcode_nospace, lodgement_date,
         CASE WHEN town IS NOT NULL AND town <> '' AND ends_with(clean, town)
              THEN {_strip("substring(clean, 1, length(clean) - length(town))")}
              ELSE clean END AS cert_address
  FROM (SELECT *, regexp_replace(replace(epc_address, ',', ''), ' +', ' ', 'g') AS clean,
               upper({_strip("address3")}) AS town
        FROM certificates)
),
address_chars AS (
  SELECT DISTINCT unnest(string_split(sale_address, '')) AS ch FROM fuzzy_sales
  UNION SELECT DISTINCT unnest(string_split(cert_address, '')) AS ch FROM fuzzy_certs
),
-- DuckDB's levenshtein counts bytes; each non-ASCII character is first mapped to an unused
-- one-byte code so that the distance counts characters.
wide_chars AS (SELECT ch, row_number() OVER (ORDER BY ch) AS k FROM address_chars WHERE ord(ch) > 127),
free_codes AS (
  SELECT range AS code, row_number() OVER (ORDER BY range) AS k FROM range(1, 128)
  WHERE range NOT IN (SELECT ord(ch) FROM address_chars WHERE ord(ch) <= 127)
),
char_map AS (
  SELECT coalesce(string_agg(ch, '' ORDER BY k), '') AS src, coalesce(string_agg(chr(CAST(code AS INTEGER)), '' ORDER BY k), '') AS dst
  FROM wide_chars JOIN free_codes USING (k)
),
fuzzy_pairs AS (
  SELECT s.sale_row, s.transaction_id, c.lmk_key, c.lodgement_date,
         CAST(levenshtein(translate(s.sale_address, m.src, m.dst), translate(c.cert_address, m.src, m.dst)) AS INTEGER) AS distance,
         CAST(date_diff('day', s.date_of_transfer, c.lodgement_date) AS INTEGER) AS gap_days,
         greatest(length(s.sale_address), length(c.cert_address)) AS longer
  FROM fuzzy_sales s JOIN fuzzy_certs c USING (postcode_nospace) CROSS JOIN char_map m
  WHERE abs(date_diff('day', s.date_of_transfer, c.lodgement_date)) <= 730
),
fuzzy AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_row ORDER BY distance, abs(gap_days), lodgement_date, lmk_key) AS rn
    FROM fuzzy_pairs WHERE distance <= longer * 0.2
  ) WHERE rn = 1
)"""

MATCH_FUZZY_SQL = (
    _with(CLEAN_SALES_CTE, CERTIFICATES_CTE, LOOKUP_CTE, REGION_SALES_CTE, FUZZY_CTE)
    + "\nSELECT transaction_id, lmk_key, distance, gap_days FROM fuzzy"
)

FUZZY_MATCH_AGREEMENT_SQL = (
    _with(CLEAN_SALES_CTE, CERTIFICATES_CTE, LOOKUP_CTE, REGION_SALES_CTE, NEAREST_CTE, FUZZY_CTE)
    + """,
exact AS (
  SELECT transaction_id, min(region_name) AS region_name, min(lmk_key) AS exact_key
  FROM matched_sales WHERE lmk_key IS NOT NULL GROUP BY transaction_id
),
fz AS (SELECT transaction_id, min(lmk_key) AS fuzzy_key FROM fuzzy GROUP BY transaction_id),
counted AS (
  SELECT region_name, count(*) AS n_exact, count(fuzzy_key) AS n_fuzzy,
         count(*) FILTER (WHERE fuzzy_key = exact_key) AS n_same
  FROM exact LEFT JOIN fz USING (transaction_id) GROUP BY region_name
)
SELECT region_name, n_exact, n_fuzzy, n_same, CAST(n_same AS DOUBLE) / n_exact AS agreement,
       CAST(n_fuzzy AS DOUBLE) / n_exact AS fuzzy_found
FROM counted"""
)

# The jobs below read the feature table; the columns they use come unchanged from the
# region join (later joins keep one row per sale), so the region-joined sales stand in.
QUARTERLY_MEDIAN_PRICE_SQL = (
    _with(CLEAN_SALES_CTE, LOOKUP_CTE, REGION_SALES_CTE)
    + """
SELECT year, quarter, region_name, make_date(year, quarter * 3, 1) AS quarter_date, median(price) AS median_price,
       count(*) AS n_sales
FROM region_sales WHERE year >= 2015 AND region_name IS NOT NULL GROUP BY year, quarter, region_name"""
)

RANK_REGIONS_SQL = (
    _with(CLEAN_SALES_CTE, LOOKUP_CTE, REGION_SALES_CTE)
    + """
SELECT region_name, median_log_price, n_sales,
       CAST(row_number() OVER (ORDER BY median_log_price, region_name) AS INTEGER) AS rank
FROM (SELECT region_name, median(ln(price)) AS median_log_price, count(*) AS n_sales
      FROM region_sales WHERE year >= 2015 AND region_name IS NOT NULL GROUP BY region_name)"""
)

DISTRICT_MEDIAN_PRICE_SQL = (
    _with(CLEAN_SALES_CTE, LOOKUP_CTE, REGION_SALES_CTE)
    + """
SELECT laua, median(price) AS median_price, count(*) AS n_sales
FROM region_sales WHERE year >= 2015 AND laua IS NOT NULL GROUP BY laua"""
)


def _box_sql(group: str) -> str:
    return _with(CLEAN_SALES_CTE, LOOKUP_CTE, REGION_SALES_CTE) + f"""
, v AS (SELECT {group} AS g, ln(price) AS x FROM region_sales WHERE year >= 2015 AND {group} IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY g)
SELECT q.g AS {group}, n, q1, median, q3, q3 - q1 AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v USING (g) GROUP BY q.g, n, q1, median, q3"""


PRICE_BOX_BY_REGION_SQL = _box_sql("region_name")
PRICE_BOX_BY_TYPE_SQL = _box_sql("property_type_label")

STATEMENTS = {
    "ingest_price_paid": INGEST_PRICE_PAID_SQL,
    "ingest_certificates": INGEST_CERTIFICATES_SQL,
    "build_postcode_lookup": BUILD_POSTCODE_LOOKUP_SQL,
    "ingest_district_indicators": DISTRICT_INDICATORS_SQL,
    "ingest_census": CENSUS_CONTROLS_SQL,
    "ingest_dated_series": DATED_SERIES_SQL,
    "ingest_period_series": PERIOD_SERIES_SQL,
    "certificate_candidates": CERTIFICATE_CANDIDATES_SQL,
    "match_fuzzy": MATCH_FUZZY_SQL,
    "fuzzy_match_agreement": FUZZY_MATCH_AGREEMENT_SQL,
    "region_quarter_price_coverage": REGION_QUARTER_PRICE_COVERAGE_SQL,
    "quarterly_median_price": QUARTERLY_MEDIAN_PRICE_SQL,
    "rank_regions": RANK_REGIONS_SQL,
    "district_median_price": DISTRICT_MEDIAN_PRICE_SQL,
    "price_box_by_region": PRICE_BOX_BY_REGION_SQL,
    "price_box_by_type": PRICE_BOX_BY_TYPE_SQL,
}


def queries() -> dict[str, str]:
    return dict(STATEMENTS)
