"""Data-quality audits of landed orders and delivered files.

Audits that compare stored names with the reference tables work on the
*distinct* stored spellings (an aggregate of the orders), compute matching
keys for those only, and join the keyed spellings back to aggregated or raw
rows with a size-checked broadcast.  Audits that count records "once per
record" de-duplicate on the columns they read, which moves only those
columns through the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import (
    CENTS, MICROS_PER_DAY, floor_days, micros_between, month_start, order_year,
)
from ordermill.functions.text import SQL_WS_CLASS, is_blank, label_key, name_key
from ordermill.operators.trends import nearest_rank_percentiles
from ordermill.sources.tables import LANDED_COLUMNS

# --------------------------------------------------------- arithmetic audit


def _money_differs(stored: str, expected) -> F.Column:
    """Stored amount and expected cents differ by at least half a cent."""
    return F.coalesce(F.abs(F.col(stored) - expected.cast("double")) >= 0.005, F.lit(False))


def order_arithmetic_audit(orders: DataFrame) -> DataFrame:
    """Records whose stored totals disagree with quantity, price and cost.

    Expected totals are computed exactly in decimal and rounded half away
    from zero to cents; a check with a null input is false.  One row per
    distinct flagged record.
    """
    units = F.col("units_sold").cast("decimal(10,0)")
    revenue = F.round(units * F.col("unit_price").cast(CENTS), 2)
    cost = F.round(units * F.col("unit_cost").cast(CENTS), 2)
    profit = F.col("total_revenue").cast(CENTS) - F.col("total_cost").cast(CENTS)
    flagged = orders.select(
        "record_no", "order_id",
        _money_differs("total_revenue", revenue).alias("bad_revenue"),
        _money_differs("total_cost", cost).alias("bad_cost"),
        _money_differs("total_profit", profit).alias("bad_profit"))
    return (flagged.where(F.col("bad_revenue") | F.col("bad_cost") | F.col("bad_profit"))
            .distinct())


ORDER_ARITHMETIC_AUDIT_SQL = """
SELECT DISTINCT * FROM (
  SELECT record_no, order_id,
    COALESCE(abs(total_revenue - CAST(round(CAST(units_sold AS DECIMAL(10,0))
             * CAST(unit_price AS DECIMAL(18,2)), 2) AS DOUBLE)) >= 0.005, false) AS bad_revenue,
    COALESCE(abs(total_cost - CAST(round(CAST(units_sold AS DECIMAL(10,0))
             * CAST(unit_cost AS DECIMAL(18,2)), 2) AS DOUBLE)) >= 0.005, false) AS bad_cost,
    COALESCE(abs(total_profit - CAST(CAST(total_revenue AS DECIMAL(18,2))
             - CAST(total_cost AS DECIMAL(18,2)) AS DOUBLE)) >= 0.005, false) AS bad_profit
  FROM landed_orders)
WHERE bad_revenue OR bad_cost OR bad_profit
"""


# ------------------------------------------------------------ order versions

def order_latest_version(orders: DataFrame) -> DataFrame:
    """The current version of each order id: latest ``ingested_at``, then the
    larger ``record_no``; ``n_versions`` counts distinct record numbers.

    Exact copies are collapsed first by a ``distinct`` that aggregates
    map-side, so a large group of copies crosses the exchange as at most one
    row per task; the window on ``order_id`` then sees one row per version.
    """
    w = Window.partitionBy("order_id").orderBy(F.col("ingested_at").desc(),
                                               F.col("record_no").desc())
    versions = orders.select("order_id", "record_no", "ingested_at", "units_sold",
                             "unit_price", "total_profit").distinct()
    by_record = Window.partitionBy("order_id").orderBy("record_no")
    ranked = (versions
              .withColumn("_rec", F.dense_rank().over(by_record))
              .withColumn("n_versions",
                          F.max("_rec").over(Window.partitionBy("order_id")).cast("bigint"))
              .withColumn("_row", F.row_number().over(w)))
    return ranked.where(F.col("_row") == 1).drop("_row", "_rec")


ORDER_LATEST_VERSION_SQL = """
SELECT order_id, record_no, ingested_at, units_sold, unit_price, total_profit, n_versions FROM (
  SELECT o.*, row_number() OVER (PARTITION BY o.order_id
                                 ORDER BY ingested_at DESC, record_no DESC) AS rn, v.n_versions
  FROM landed_orders o
  JOIN (SELECT order_id, COUNT(DISTINCT record_no) AS n_versions FROM landed_orders
        GROUP BY order_id) v ON o.order_id = v.order_id)
WHERE rn = 1
"""


def exact_duplicate_records(orders: DataFrame) -> DataFrame:
    """Rows loaded more than once (equal in every column, nulls equal).

    Rows are grouped on ``record_no`` plus a 64-bit fingerprint of all
    columns and a null mask, so only three numbers per row cross the
    exchange instead of the whole row.
    """
    cols = [c for c in orders.columns]
    fingerprint = F.xxhash64(*[F.col(c) for c in cols])
    null_mask = sum((F.col(c).isNull().cast("bigint") * (1 << i) for i, c in enumerate(cols)),
                    F.lit(0).cast("bigint"))
    grouped = (orders.groupBy("record_no", fingerprint.alias("_fp"), null_mask.alias("_nulls"))
               .agg(F.count(F.lit(1)).alias("n_copies"), F.first("order_id").alias("order_id")))
    return grouped.where(F.col("n_copies") > 1).select("record_no", "order_id", "n_copies")


EXACT_DUPLICATE_RECORDS_SQL = f"""
SELECT record_no, order_id, COUNT(*) AS n_copies
FROM landed_orders
GROUP BY {", ".join(LANDED_COLUMNS)}
HAVING COUNT(*) > 1
"""


# ---------------------------------------------------------- name matching

def country_spellings(orders: DataFrame, countries: DataFrame) -> DataFrame:
    """Every distinct stored country spelling with its reference country.

    Columns: stored_country, canonical_country (null if none matches),
    region of the reference country, n_rows (rows with that spelling).
    """
    stored = (orders.where(F.col("country").isNotNull()).groupBy("country")
              .agg(F.count(F.lit(1)).alias("n_rows"))
              .withColumn("_key", name_key(F.col("country"))))
    ref = countries.select(F.col("country").alias("canonical_country"),
                           F.col("region").alias("reference_region"),
                           name_key(F.col("country")).alias("_key"))
    return (stored.join(ref, "_key", "left")
            .select(F.col("country").alias("stored_country"), "canonical_country",
                    "reference_region", "n_rows"))


def country_name_canonical(orders: DataFrame, countries: DataFrame) -> DataFrame:
    """Map each stored country spelling to its canonical reference name."""
    return country_spellings(orders, countries).drop("reference_region")


def _sql_key(expr: str) -> str:
    ws = SQL_WS_CLASS
    return f"lower(nfc_normalize(regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')))"


COUNTRY_NAME_CANONICAL_SQL = f"""
SELECT s.country AS stored_country, r.country AS canonical_country, s.n_rows
FROM (SELECT country, COUNT(*) AS n_rows FROM landed_orders WHERE country IS NOT NULL
      GROUP BY country) s
LEFT JOIN country_regions r ON {_sql_key('s.country')} = {_sql_key('r.country')}
"""


def region_consistency_check(orders: DataFrame, countries: DataFrame) -> DataFrame:
    """Per reference country, rows whose region is missing or disagrees.

    Orders are first counted per (country, region) spelling pair; matching
    and comparing happen on that aggregate.
    """
    pairs = (orders.where(F.col("country").isNotNull())
             .groupBy("country", "region").agg(F.count(F.lit(1)).alias("_n")))
    spellings = (country_spellings(orders, countries)
                 .where(F.col("canonical_country").isNotNull())
                 .select(F.col("stored_country").alias("country"), "canonical_country",
                         "reference_region"))
    matched = pairs.join(spellings, "country")
    agree = label_key(F.col("region")) == label_key(F.col("reference_region"))
    return (matched.groupBy(F.col("canonical_country").alias("country"))
            .agg(F.sum("_n").alias("n_rows"),
                 F.sum(F.when(F.col("region").isNull(), F.col("_n")).otherwise(0))
                 .alias("n_region_null"),
                 F.sum(F.when(F.col("region").isNotNull() & ~agree, F.col("_n")).otherwise(0))
                 .alias("n_region_mismatch")))


def _sql_label(expr: str) -> str:
    ws = SQL_WS_CLASS
    return f"lower(regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g'))"


REGION_CONSISTENCY_CHECK_SQL = f"""
SELECT r.country, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE o.region IS NULL) AS n_region_null,
       COUNT(*) FILTER (WHERE o.region IS NOT NULL
                        AND {_sql_label('o.region')} <> {_sql_label('r.region')})
         AS n_region_mismatch
FROM landed_orders o JOIN country_regions r ON {_sql_key('o.country')} = {_sql_key('r.country')}
GROUP BY r.country
"""


def price_list_deviation(orders: DataFrame, price_list: DataFrame) -> DataFrame:
    """Charged unit prices against the list price valid at the order date.

    Stored item types are matched to the price list through their trimmed,
    case-folded key (computed on distinct spellings).  The price list is a
    small fixed table: it is broadcast and joined on the item key plus the
    validity range of each version.
    """
    rows = orders.where(F.col("unit_price").isNotNull() & F.col("item_type").isNotNull())
    spellings = (rows.select("item_type").distinct()
                 .withColumn("_key", label_key(F.col("item_type"))))
    versions = price_list.select(F.col("item_type").alias("list_item"), "valid_from", "valid_to",
                                 "list_price", label_key(F.col("item_type")).alias("_key"))
    items = (versions.select("_key", "list_item").distinct())
    spellings = spellings.join(items, "_key").select("item_type", "list_item")
    keyed = rows.select("item_type", "order_date", "unit_price").join(spellings,
                       "item_type")
    v = versions.drop("_key")
    cond = ((keyed["list_item"] == v["list_item"]) & (v["valid_from"] <= keyed["order_date"])
            & (v["valid_to"].isNull() | (keyed["order_date"] < v["valid_to"])))
    priced = keyed.join(v, cond).select(keyed["list_item"].alias("item_type"), "order_date",
                                        "unit_price", "list_price")
    diff = F.col("unit_price") - F.col("list_price")
    below = diff <= -0.005
    above = diff >= 0.005
    return (priced.groupBy("item_type", order_year().alias("order_year"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(~below & ~above, 1)).alias("n_at_list"),
                 F.count(F.when(below, 1)).alias("n_below_list"),
                 F.count(F.when(above, 1)).alias("n_above_list"),
                 F.avg(F.when(below, 1 - F.col("unit_price") / F.col("list_price")))
                 .alias("avg_discount")))


PRICE_LIST_DEVIATION_SQL = f"""
SELECT p.item_type, CAST(year(o.order_date) AS INTEGER) AS order_year, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE abs(o.unit_price - p.list_price) < 0.005) AS n_at_list,
       COUNT(*) FILTER (WHERE o.unit_price - p.list_price <= -0.005) AS n_below_list,
       COUNT(*) FILTER (WHERE o.unit_price - p.list_price >= 0.005) AS n_above_list,
       AVG(1 - o.unit_price / p.list_price) FILTER (WHERE o.unit_price - p.list_price <= -0.005)
         AS avg_discount
FROM landed_orders o
JOIN item_price_list p
  ON {_sql_label('o.item_type')} = lower(p.item_type)
 AND p.valid_from <= o.order_date AND (p.valid_to IS NULL OR o.order_date < p.valid_to)
WHERE o.unit_price IS NOT NULL
GROUP BY ALL
"""


# ---------------------------------------------------------- column profile

def column_quality_profile(orders: DataFrame) -> DataFrame:
    """Row count, nulls, blank strings and distinct values of every column.

    One aggregate per column, unioned: each branch reads only its own column
    from the Parquet scan and groups it by value in its own type (a partial
    aggregate, so repeated values collapse before the exchange), then the
    per-value counts are summed per column.  Distinct counts are exact.
    """
    types = dict(orders.dtypes)
    branches = []
    for c in orders.columns:
        per_value = orders.groupBy(F.col(c).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        blank = (F.coalesce(is_blank(F.col("_v")), F.lit(False)) if types[c] == "string"
                 else F.lit(False))
        branches.append(per_value.select(F.lit(c).alias("column_name"), "_n",
                                         F.col("_v").isNull().alias("_null"),
                                         blank.alias("_blank")))
    pairs = branches[0]
    for b in branches[1:]:
        pairs = pairs.unionByName(b)
    return pairs.groupBy("column_name").agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("_null"), F.col("_n")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.col("_blank"), F.col("_n")).otherwise(0)).alias("n_blank"),
        F.count(F.when(~F.col("_null"), 1)).alias("n_distinct"))


def _profile_sql() -> str:
    string_cols = {"region", "country", "item_type", "sales_channel", "order_priority",
                   "source_file"}
    parts = []
    for c in LANDED_COLUMNS:
        blank = (f"COUNT(*) FILTER (WHERE regexp_full_match({c}, '{SQL_WS_CLASS}*'))"
                 if c in string_cols else "0")
        parts.append(f"SELECT '{c}' AS column_name, COUNT(*) AS n_rows, "
                     f"COUNT(*) - COUNT({c}) AS n_null, CAST({blank} AS BIGINT) AS n_blank, "
                     f"COUNT(DISTINCT {c}) AS n_distinct FROM landed_orders")
    return "\nUNION ALL\n".join(parts)


COLUMN_QUALITY_PROFILE_SQL = _profile_sql()


# ---------------------------------------------------------------- timing

def late_arrival_profile(orders: DataFrame) -> DataFrame:
    """Load delay (ingested_at - order_date) per order year, once per record."""
    records = orders.select("record_no", "order_date", "ingested_at").distinct()
    delay = micros_between("order_date", "ingested_at")
    return (records.groupBy(order_year().alias("order_year"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count(F.when(delay > 30 * MICROS_PER_DAY, 1)).alias("n_late"),
                 F.count(F.when(delay > 180 * MICROS_PER_DAY, 1)).alias("n_very_late"),
                 floor_days(F.max(delay)).alias("max_delay_days")))


LATE_ARRIVAL_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT record_no, order_date, ingested_at FROM landed_orders),
d AS (SELECT *, date_diff('microsecond', order_date, ingested_at) AS us FROM r)
SELECT CAST(year(order_date) AS INTEGER) AS order_year, COUNT(*) AS n_records,
       COUNT(*) FILTER (WHERE us > 30 * 86400000000) AS n_late,
       COUNT(*) FILTER (WHERE us > 180 * 86400000000) AS n_very_late,
       CAST(floor(MAX(us) / 86400000000) AS BIGINT) AS max_delay_days
FROM d GROUP BY ALL
"""


def ship_before_order_rows(orders: DataFrame) -> DataFrame:
    """Records that claim to have shipped before they were ordered."""
    rows = (orders.where(F.col("ship_date") < F.col("order_date"))
            .select("record_no", "order_id", "order_date", "ship_date").distinct())
    return rows.withColumn("days_early", floor_days(micros_between("ship_date", "order_date")))


SHIP_BEFORE_ORDER_ROWS_SQL = """
SELECT DISTINCT record_no, order_id, order_date, ship_date,
       CAST(floor(date_diff('microsecond', ship_date, order_date) / 86400000000) AS BIGINT)
         AS days_early
FROM landed_orders WHERE ship_date < order_date
"""


# ------------------------------------------------------------ file resends

def feed_file_resends(lines: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier file under another name.

    A file's content is its lines in ``line_no`` order.  Each file gets a
    96-bit order-aware fingerprint (XOR of per-line hashes that include the
    line number, plus a second independent hash) in one aggregate.  Within a
    fingerprint the earliest file, then smallest name, is the original; each
    later file is confirmed line by line against it with a join on
    (original, line_no) before it is reported.
    """
    files = lines.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64(F.col("line_no"), F.col("line"))).alias("_fp1"),
        F.bit_xor(F.hash(F.col("line"), F.col("line_no")).cast("bigint")).alias("_fp2"))
    w = Window.partitionBy("n_lines", "_fp1", "_fp2").orderBy("received_at", "file_name")
    ranked = files.select("file_name", "n_lines", F.row_number().over(w).alias("_pos"),
                          F.first("file_name").over(w).alias("original_file"))
    candidates = ranked.where(F.col("_pos") > 1).select("file_name", "original_file", "n_lines")
    copy = (lines.join(candidates, "file_name")
            .select("file_name", "original_file", "line_no", F.col("line").alias("_l1")))
    originals = candidates.select(F.col("original_file").alias("file_name")).distinct()
    orig = (lines.join(originals, "file_name", "left_semi")
            .select(F.col("file_name").alias("original_file"), "line_no",
                    F.col("line").alias("_l2")))
    same = (copy.join(orig, ["original_file", "line_no"])
            .groupBy("file_name", "original_file")
            .agg(F.count(F.when(F.col("_l1") == F.col("_l2"), 1)).alias("_same")))
    return (candidates.join(same, ["file_name", "original_file"])
            .where(F.col("_same") == F.col("n_lines"))
            .select("file_name", "original_file", "n_lines"))


FEED_FILE_RESENDS_SQL = """
WITH f AS (
  SELECT file_name, MIN(received_at) AS received_at, COUNT(*) AS n_lines,
         string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM order_feed_lines GROUP BY file_name),
r AS (
  SELECT file_name, n_lines,
         first_value(file_name) OVER (PARTITION BY content, n_lines
             ORDER BY received_at, file_name COLLATE "binary") AS original_file,
         row_number() OVER (PARTITION BY content, n_lines
             ORDER BY received_at, file_name COLLATE "binary") AS pos
  FROM f)
SELECT file_name, original_file, n_lines FROM r WHERE pos > 1
"""


# ----------------------------------------------------------------- outliers

def price_outlier_orders(orders: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Order lines priced far from their item type's usual price that year.

    Per (item type, year): ``med`` is the lower median price and ``mad`` the
    lower median absolute deviation from it.  Both medians are exact and
    computed on per-value counts; the group statistics table is small and
    joined back with a size-checked broadcast.
    """
    records = (orders.where(F.col("item_type").isNotNull() & F.col("unit_price").isNotNull())
               .select("record_no", "order_id", "item_type",
                       order_year().alias("order_year"), "unit_price")
               .distinct())
    keys = ["item_type", "order_year"]
    med = (nearest_rank_percentiles(records, keys, "unit_price", {"med_price": 50})
           .drop("n_rows"))
    with_med = records.join(med, keys).withColumn(
        "_dev", F.abs(F.col("unit_price") - F.col("med_price")))
    mad = nearest_rank_percentiles(with_med, keys, "_dev", {"_mad": 50}).drop("n_rows")
    scored = with_med.join(mad, keys)
    outlier = (((F.col("_mad") > 0) & (F.col("_dev") > F.lit(threshold) * F.col("_mad")))
               | ((F.col("_mad") == 0) & (F.col("unit_price") != F.col("med_price"))))
    z = F.when(F.col("_mad") > 0, (F.col("unit_price") - F.col("med_price")) / F.col("_mad"))
    return scored.where(outlier).select("record_no", "order_id", "item_type", "order_year",
                                        "unit_price", "med_price", z.alias("robust_z"))


PRICE_OUTLIER_ORDERS_SQL = """
WITH d AS (
  SELECT DISTINCT record_no, order_id, item_type, CAST(year(order_date) AS INTEGER) AS order_year,
         unit_price
  FROM landed_orders WHERE item_type IS NOT NULL AND unit_price IS NOT NULL),
m AS (
  SELECT item_type, order_year, unit_price AS med FROM (
    SELECT item_type, order_year, unit_price,
           row_number() OVER (PARTITION BY item_type, order_year ORDER BY unit_price) AS pos,
           COUNT(*) OVER (PARTITION BY item_type, order_year) AS n FROM d)
  WHERE pos = (n + 1) // 2),
dev AS (SELECT d.*, m.med, abs(d.unit_price - m.med) AS ad FROM d JOIN m USING (item_type, order_year)),
mad AS (
  SELECT item_type, order_year, ad AS mad FROM (
    SELECT item_type, order_year, ad,
           row_number() OVER (PARTITION BY item_type, order_year ORDER BY ad) AS pos,
           COUNT(*) OVER (PARTITION BY item_type, order_year) AS n FROM dev)
  WHERE pos = (n + 1) // 2)
SELECT record_no, order_id, item_type, order_year, unit_price, med AS med_price,
       CASE WHEN mad > 0 THEN (unit_price - med) / mad END AS robust_z
FROM dev JOIN mad USING (item_type, order_year)
WHERE (mad > 0 AND ad > 5 * mad) OR (mad = 0 AND unit_price <> med)
"""


def monthly_volume_anomalies(orders: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Country-months whose record count departs from the country's usual volume.

    The mean and sample standard deviation per country are computed from
    exact integer sums (count, sum and sum of squares of monthly counts).
    """
    records = (orders.where(F.col("country").isNotNull())
               .select("record_no", "country", "order_date").distinct())
    monthly = (records.groupBy("country", month_start().alias("order_month"))
               .agg(F.count(F.lit(1)).alias("n_rows")))
    per_country = Window.partitionBy("country")
    m = F.count(F.lit(1)).over(per_country)
    s1 = F.sum("n_rows").over(per_country)
    s2 = F.sum(F.col("n_rows") * F.col("n_rows")).over(per_country)
    stats = monthly.select("country", "order_month", "n_rows",
                           m.alias("_m"), s1.alias("_s1"), s2.alias("_s2"))
    mean = F.col("_s1").cast("double") / F.col("_m").cast("double")
    var = F.try_divide(
        (F.col("_m").cast("decimal(38,0)") * F.col("_s2") - F.col("_s1").cast("decimal(38,0)")
         * F.col("_s1")).cast("double"),
        (F.col("_m") * (F.col("_m") - 1)).cast("double"))
    sd = F.sqrt(var)
    scored = stats.select("country", "order_month", "n_rows", mean.alias("_mean"), sd.alias("_sd"))
    flag = (F.col("_sd") > 0) & (F.abs(F.col("n_rows") - F.col("_mean"))
                                 > F.lit(threshold) * F.col("_sd"))
    return scored.where(flag).select(
        "country", "order_month", "n_rows",
        ((F.col("n_rows") - F.col("_mean")) / F.col("_sd")).alias("z"))


MONTHLY_VOLUME_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT record_no, country, order_date FROM landed_orders
           WHERE country IS NOT NULL),
mth AS (SELECT country, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
               COUNT(*) AS n_rows FROM r GROUP BY ALL),
s AS (SELECT *, COUNT(*) OVER (PARTITION BY country) AS m,
             SUM(n_rows) OVER (PARTITION BY country) AS s1,
             SUM(n_rows * n_rows) OVER (PARTITION BY country) AS s2 FROM mth),
z AS (SELECT country, order_month, n_rows, CAST(s1 AS DOUBLE) / CAST(m AS DOUBLE) AS mean,
             sqrt(CASE WHEN m > 1 THEN CAST(m * s2 - s1 * s1 AS DOUBLE) / CAST(m * (m - 1) AS DOUBLE)
                  END) AS sd
      FROM s)
SELECT country, order_month, n_rows, (n_rows - mean) / sd AS z FROM z
WHERE sd > 0 AND abs(n_rows - mean) > 3 * sd
"""


def restated_orders_by_country(orders: DataFrame) -> DataFrame:
    """Orders restated at least once (more than one record number), per
    country of their current version, with the restated share."""
    latest = order_latest_version(orders.select(
        "order_id", "record_no", "ingested_at", "units_sold", "unit_price", "total_profit"))
    current_country = (orders.select("record_no", "country").distinct())
    per_order = latest.select("order_id", "record_no", "n_versions").join(
        current_country, "record_no")
    return (per_order.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.count(F.when(F.col("n_versions") > 1, 1)).alias("n_restated"))
            .withColumn("restated_share", F.col("n_restated") / F.col("n_orders")))


RESTATED_ORDERS_BY_COUNTRY_SQL = """
WITH v AS (
  SELECT order_id, record_no, country,
         row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, record_no DESC) AS rn,
         COUNT(DISTINCT record_no) OVER (PARTITION BY order_id) AS n_versions
  FROM (SELECT DISTINCT order_id, record_no, ingested_at, country FROM landed_orders))
SELECT country, COUNT(*) AS n_orders, COUNT(*) FILTER (WHERE n_versions > 1) AS n_restated,
       CAST(COUNT(*) FILTER (WHERE n_versions > 1) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE)
         AS restated_share
FROM v WHERE rn = 1 GROUP BY country
"""
