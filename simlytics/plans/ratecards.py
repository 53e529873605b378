"""Rate-card jobs: vendor sheets to one comparison table per carrier and network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlytics.functions.text import safe_name
from simlytics.operators import ratecards as R
from simlytics.plans.usage import BILLABLE_USAGE_SQL, RUN_DATE, billable_usage, stage
from simlytics.plans.workspace import materialize, table_dir
from simlytics.sources.tables import Tables


class RateCardRun:
    """All stages of one rate-card build, each built once.

    The card after each merge is read by several later stages, so it is
    written once to the shared folder (vendor sheets are small) instead of
    being recomputed by every consumer.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.t = Tables(spark, data_dir)

    @stage
    def sheets(self) -> DataFrame:
        return self.t.rate_sheets

    @stage
    def alder(self) -> DataFrame:
        return R.canonical_feed(self.sheets())

    @stage
    def birch(self) -> DataFrame:
        return R.explode_feed(self.sheets())

    @stage
    def card_ab(self) -> DataFrame:
        return materialize(R.merge_by_network(self.alder(), self.birch(), self.t.country_aliases), "card_ab")

    @stage
    def cedar(self) -> DataFrame:
        return R.resolve_country(self.sheets(), self.t.country_aliases, self.t.networks)

    @stage
    def stripped(self) -> DataFrame:
        return R.stripped_names(self.cedar(), self.card_ab())

    @stage
    def similarity(self) -> DataFrame:
        return R.name_similarity(self.stripped())

    @stage
    def matches(self) -> DataFrame:
        return R.fuzzy_best_match(self.stripped(), self.card_ab())

    @stage
    def card_abc(self) -> DataFrame:
        return materialize(R.merge_matched_feed(self.card_ab(), self.cedar(), self.matches()), "card_abc")

    @stage
    def card_abcd(self) -> DataFrame:
        banded = R.merge_banded_feed(self.card_abc(), R.banded_feed(self.sheets(), self.t.networks))
        return materialize(banded, "card_abcd")

    @stage
    def first_match(self) -> DataFrame:
        return R.first_list_match(self.sheets(), self.card_abcd())

    @stage
    def merged(self) -> DataFrame:
        return R.merge_list_feed(self.sheets(), self.card_abcd(), self.first_match())


def canonical_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alder price lines in canonical form without repeats."""
    return RateCardRun(spark, data_dir).alder()


def explode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birch lines, one per listed network, price in USD."""
    return RateCardRun(spark, data_dir).birch()


def merge_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alder and birch joined by network code, with country code by alias."""
    return RateCardRun(spark, data_dir).card_ab()


def resolve_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cedar lines with normalized country and code."""
    return RateCardRun(spark, data_dir).cedar()


def strip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier names without country names, codes and noise words."""
    return RateCardRun(spark, data_dir).stripped()


def name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity of cedar and card carrier names within each country."""
    return RateCardRun(spark, data_dir).similarity()


def fuzzy_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best card carrier per cedar line, if similar enough."""
    return RateCardRun(spark, data_dir).matches()


def merge_matched_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate card with cedar prices added through fuzzy matches."""
    return RateCardRun(spark, data_dir).card_abc()


def merge_banded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate card with dogwood's three band prices added through fuzzy matches."""
    return RateCardRun(spark, data_dir).card_abcd()


def first_list_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per elm line, the first listed network the card knows."""
    return RateCardRun(spark, data_dir).first_match()


def merge_list_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elm lines with their card rows plus card rows no elm list names."""
    return RateCardRun(spark, data_dir).merged()


def sanitized(df: DataFrame) -> DataFrame:
    """Rename every column to its safe name; two columns with one safe name are rejected."""
    names = [safe_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, safe in zip(df.columns, names):
        if safe in seen:
            raise ValueError(f"columns {seen[safe]!r} and {raw!r} both become {safe!r}")
        seen[safe] = raw
    return df.toDF(*names)


def rate_card(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Whole job: consolidate the five vendors and write the rate card table.

    The table is replaced whole on every run, so a changed column set simply
    replaces the old layout.
    """
    path = path or table_dir(spark, data_dir, "rate_card")
    sanitized(RateCardRun(spark, data_dir).merged()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sanitize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe column names for the raw band headers, with collisions flagged."""
    return R.band_columns(Tables(spark, data_dir).rate_sheets)


def rate_sheet_ingest(spark: SparkSession, data_dir: str, clean_path: str | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    """Validate vendor lines: accepted ones to a clean table, rejected ones with
    their reason to a quarantine table; one result row per line."""
    checked = R.rate_sheet_checks(Tables(spark, data_dir).rate_sheets)
    clean_path = clean_path or table_dir(spark, data_dir, "rate_sheets_clean")
    quarantine_path = quarantine_path or table_dir(spark, data_dir, "rate_sheets_quarantine")
    checked.write.mode("overwrite").parquet(quarantine_path + "_all")
    all_rows = spark.read.parquet(quarantine_path + "_all")
    all_rows.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    all_rows.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return all_rows.select("row_id", "vendor", "reason")


def cheapest_vendor_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest USD per MB quote per network code across code-listing vendors."""
    return R.cheapest_vendor_price(Tables(spark, data_dir).rate_sheets)


def vendor_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes per network code and vendor that changed since the last archived load."""
    t = Tables(spark, data_dir)
    return R.vendor_price_changes(t.rate_sheets, t.rate_sheet_archive)


def vendor_sourcing_cost(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """What this month's roaming usage in each country would cost at each vendor's current rates."""
    return R.vendor_sourcing_cost(billable_usage(spark, data_dir, as_of), Tables(spark, data_dir).rate_sheets)


# Reference SQL (DuckDB, tables registered as views under their names) for the
# cheapest quoted USD price per network code.
CHEAPEST_VENDOR_PRICE_SQL = """
WITH quotes AS (
    SELECT 'alder' AS vendor, plmns AS plmn, price FROM rate_sheets WHERE vendor = 'alder'
    UNION ALL
    SELECT 'birch', unnest(string_split(plmns, '/')),
           CAST(round(CAST(price AS DECIMAL(38, 12)) * 0.13, 5) AS DOUBLE)
    FROM rate_sheets WHERE vendor = 'birch'
    UNION ALL
    SELECT 'elm', trim(unnest(string_split(plmns, ','))), price
    FROM rate_sheets WHERE vendor = 'elm' AND carrier IS NOT NULL AND carrier <> 'Not Found'),
valid AS (
    SELECT * FROM quotes
    WHERE price IS NOT NULL AND price > 0 AND plmn IS NOT NULL AND plmn <> '')
SELECT plmn, min(price) AS cheapest_price,
       arg_min(vendor, (price, vendor)) AS vendor,
       count(DISTINCT vendor) AS vendors, count(*) AS quotes
FROM valid
GROUP BY plmn
"""

CANONICAL_FEED_SQL = """
SELECT DISTINCT country, carrier, plmns AS plmn, price AS alder_price
FROM rate_sheets WHERE vendor = 'alder'
"""

EXPLODE_FEED_SQL = """
SELECT country, carrier, unnest(string_split(plmns, '/')) AS plmn, availability,
       CAST(round(CAST(price AS DECIMAL(38, 12)) * 0.13, 5) AS DOUBLE) AS birch_price
FROM rate_sheets WHERE vendor = 'birch' AND plmns IS NOT NULL
"""

RESOLVE_COUNTRY_SQL = """
WITH al AS (
    SELECT alias, country_code AS alias_code, country_name AS alias_name FROM country_aliases
    WHERE country_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY alias ORDER BY country_code, country_name) = 1),
nc AS (
    SELECT country_name, min(country_code) AS name_code FROM networks
    WHERE country_name IS NOT NULL GROUP BY country_name)
SELECT c.row_id,
       CASE WHEN al.alias_code IS NOT NULL THEN al.alias_name ELSE c.country END AS country,
       CASE WHEN al.alias_code IS NOT NULL THEN al.alias_code ELSE nc.name_code END AS country_code,
       c.carrier, c.price AS cedar_price
FROM rate_sheets c
LEFT JOIN al ON al.alias = c.country
LEFT JOIN nc ON nc.country_name = c.country
WHERE c.vendor = 'cedar'
"""

MERGE_BY_NETWORK_SQL = f"""
WITH card AS (
    SELECT coalesce(a.country, b.country) AS country, coalesce(a.carrier, b.carrier) AS carrier,
           coalesce(a.plmn, b.plmn) AS plmn, a.alder_price, b.birch_price, b.availability
    FROM ({CANONICAL_FEED_SQL}) a FULL JOIN ({EXPLODE_FEED_SQL}) b ON a.plmn = b.plmn),
al AS (SELECT alias, min(country_code) AS alias_code FROM country_aliases
       WHERE country_code IS NOT NULL GROUP BY alias)
SELECT card.country, al.alias_code AS country_code, card.carrier, card.plmn, card.alder_price,
       card.birch_price, card.availability
FROM card LEFT JOIN al ON al.alias = card.country
"""

# White space in the Unicode sense, as the Spark job trims it.
_SPACE = r"[\s\x{0B}\x{85}\p{Z}]+"


def _strip_sql(name: str, token: str) -> str:
    """One token of the stripping rule as a DuckDB expression."""
    return (f"CASE WHEN {token} IS NOT NULL AND contains({name}, {token}) "
            f"THEN regexp_replace(replace({name}, {token}, ''), '^{_SPACE}|{_SPACE}$', '', 'g') "
            f"ELSE {name} END")


def _strip_all_sql(name: str, tokens: list[str]) -> str:
    for t in tokens:
        name = _strip_sql(name, t)
    return name


STRIP_TOKENS_SQL = f"""
SELECT 'cedar' AS side, row_id, country_code, carrier,
       {_strip_all_sql("carrier", ["country", "country_code", "'Communications Inc. '"])} AS fixed_carrier
FROM ({RESOLVE_COUNTRY_SQL}) c
UNION ALL
SELECT 'card' AS side, CAST(NULL AS BIGINT) AS row_id, country_code, carrier,
       {_strip_all_sql("carrier", ["country", "country_code", "'Communications'"])} AS fixed_carrier
FROM ({MERGE_BY_NETWORK_SQL}) k
"""

SANITIZE_COLUMNS_SQL = """
WITH n AS (
    SELECT band, trim(regexp_replace(band, '[^A-Za-z0-9_]', '_', 'g'), '_') AS column_name
    FROM (SELECT DISTINCT band FROM rate_sheets WHERE band IS NOT NULL) b)
SELECT band, column_name, count(*) OVER (PARTITION BY column_name) > 1 AS collides
FROM n
"""

VENDOR_SOURCING_COST_SQL = f"""
WITH quotes AS (
    SELECT vendor, plmns AS plmn, price FROM rate_sheets WHERE vendor = 'alder'
    UNION ALL
    SELECT vendor, unnest(string_split(plmns, '/')), CAST(round(CAST(price AS DECIMAL(38, 12)) * 0.13, 5) AS DOUBLE)
    FROM rate_sheets WHERE vendor = 'birch'
    UNION ALL
    SELECT vendor, trim(unnest(string_split(plmns, ','))), price
    FROM rate_sheets WHERE vendor = 'elm' AND carrier IS NOT NULL AND carrier <> 'Not Found'),
prices AS (SELECT vendor, left(plmn, 3) AS mcc, min(price) AS price FROM quotes
           WHERE price > 0 AND plmn <> '' GROUP BY 1, 2),
used AS (SELECT country_code, mcc, usage_gb FROM ({BILLABLE_USAGE_SQL}) b
         WHERE is_local = false AND usage_gb IS NOT NULL),
country AS (SELECT country_code, sum(usage_gb) AS usage_gb FROM used GROUP BY country_code)
SELECT u.country_code, p.vendor, any_value(c.usage_gb) AS usage_gb, sum(u.usage_gb) AS covered_gb,
       sum(u.usage_gb * 1024 * p.price) AS cost_usd,
       sum(u.usage_gb * 1024 * p.price) / nullif(sum(u.usage_gb), 0) AS usd_per_gb
FROM used u JOIN prices p USING (mcc) JOIN country c ON c.country_code = u.country_code
GROUP BY u.country_code, p.vendor
"""
