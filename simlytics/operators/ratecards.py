"""Vendor rate cards: five vendors' price lists consolidated per carrier and network.

Vendors ``alder`` and ``birch`` list network codes (PLMNs) and are joined on
them; ``cedar`` and ``dogwood`` list only carrier names, which are matched to
the card by insert/delete similarity within a country; ``elm`` lists codes as a
comma list and takes the first code the card knows.  Matching is a blocked
equi-join on country over *distinct* names, so the work is the sum over
countries of (distinct probe names x distinct card names), scored in the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlytics.functions.similarity import character_counts, reaches_cutoff, score_from_lcs, shared_characters, with_lcs
from simlytics.functions.text import safe_column_name, strip_space, strip_tokens

# Vendors as named in the rate sheets.
ALDER, BIRCH, CEDAR, DOGWOOD, ELM = "alder", "birch", "cedar", "dogwood", "elm"
BIRCH_USD_RATE = 0.13
CEDAR_CUTOFF = 50.0
DOGWOOD_CUTOFF = 60.0
#: Names a side that one task compares at a time.
NAMES_PER_BLOCK = 1000
NOT_FOUND = "Not Found"
# Noise words removed from carrier names before matching.
CARD_NOISE = ["Communications"]
CEDAR_NOISE = ["Communications Inc. "]
# Dogwood revenue bands: output column and the prefix its header starts with.
DOGWOOD_BANDS = [("price_lt_100k", "<100K"), ("price_100k_400k", "≥100K"),
                 ("price_ge_400k", "≥400K")]
PRICE_COLUMNS = ["alder_price", "birch_price", "cedar_price", "price_lt_100k",
                 "price_100k_400k", "price_ge_400k"]


def vendor_rows(sheets: DataFrame, vendor: str) -> DataFrame:
    return sheets.filter(F.col("vendor") == vendor)


def birch_usd(price):
    """USD price of a birch line: price x rate rounded half up to 5 decimals, in
    exact decimal arithmetic (binary doubles would round some halves down)."""
    exact = price.cast("decimal(38,12)") * F.lit(Decimal(str(BIRCH_USD_RATE)))
    return F.round(exact, 5).cast("double")


def canonical_feed(sheets: DataFrame) -> DataFrame:
    """Alder lines as (country, carrier, plmn, alder_price), repeats removed."""
    return (vendor_rows(sheets, ALDER)
            .select("country", "carrier", F.col("plmns").alias("plmn"), F.col("price").alias("alder_price"))
            .distinct())


def explode_feed(sheets: DataFrame) -> DataFrame:
    """Birch lines, one per '/'-separated PLMN (untrimmed), price converted to USD."""
    return vendor_rows(sheets, BIRCH).select(
        "country", "carrier", F.explode(F.split("plmns", "/")).alias("plmn"), "availability",
        birch_usd(F.col("price")).alias("birch_price"))


def alias_codes(aliases: DataFrame) -> DataFrame:
    """Per alias: the smallest non-NULL country code and that row's display name."""
    return (aliases.filter(F.col("country_code").isNotNull())
            .groupBy("alias").agg(F.min(F.struct("country_code", "country_name")).alias("a"))
            .select("alias", F.col("a.country_code").alias("alias_code"),
                    F.col("a.country_name").alias("alias_name")))


def name_codes(networks: DataFrame) -> DataFrame:
    """Per networks country_name: the smallest country code."""
    return (networks.filter(F.col("country_name").isNotNull())
            .groupBy("country_name").agg(F.min("country_code").alias("name_code")))


def merge_by_network(alder: DataFrame, birch: DataFrame, aliases: DataFrame) -> DataFrame:
    """Full join of alder and birch on PLMN; alder's identity wins, code by alias."""
    a = alder.select(*[F.col(c).alias(f"a_{c}") for c in alder.columns])
    b = birch.select(*[F.col(c).alias(f"b_{c}") for c in birch.columns])
    j = a.join(b, F.col("a_plmn") == F.col("b_plmn"), "full")
    card = j.select(
        F.coalesce("a_country", "b_country").alias("country"),
        F.coalesce("a_carrier", "b_carrier").alias("carrier"),
        F.coalesce("a_plmn", "b_plmn").alias("plmn"),
        F.col("a_alder_price").alias("alder_price"), F.col("b_birch_price").alias("birch_price"),
        F.col("b_availability").alias("availability"))
    codes = alias_codes(aliases).select(F.col("alias").alias("country"), F.col("alias_code"))
    return (card.join(codes, "country", "left")
            .select("country", F.col("alias_code").alias("country_code"), "carrier", "plmn",
                    "alder_price", "birch_price", "availability"))


def resolve_country(sheets: DataFrame, aliases: DataFrame, networks: DataFrame) -> DataFrame:
    """Cedar lines with the country name normalized through aliases and a code attached."""
    c = vendor_rows(sheets, CEDAR).select("row_id", "country", "carrier", F.col("price").alias("cedar_price"))
    al = alias_codes(aliases).withColumnRenamed("alias", "country")
    nc = name_codes(networks).withColumnRenamed("country_name", "country")
    j = c.join(al, "country", "left").join(nc, "country", "left")
    has_alias = F.col("alias_code").isNotNull()
    return j.select(
        "row_id",
        F.when(has_alias, F.col("alias_name")).otherwise(F.col("country")).alias("country"),
        F.when(has_alias, F.col("alias_code")).otherwise(F.col("name_code")).alias("country_code"),
        "carrier", "cedar_price")


def stripped_names(cedar: DataFrame, card: DataFrame) -> DataFrame:
    """Carrier names without country name, code and noise words, for both sides."""
    ced = cedar.select(
        F.lit(CEDAR).alias("side"), "row_id", "country_code", "carrier",
        strip_tokens(F.col("carrier"), [F.col("country"), F.col("country_code"), *CEDAR_NOISE])
        .alias("fixed_carrier"))
    crd = card.select(
        F.lit("card").alias("side"), F.lit(None).cast("bigint").alias("row_id"), "country_code",
        "carrier",
        strip_tokens(F.col("carrier"), [F.col("country"), F.col("country_code"), *CARD_NOISE])
        .alias("fixed_carrier"))
    return ced.unionByName(crd)


def similarity_pairs(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct (country_code, name_a, name_b) pairs within a country with LCS and score.

    ``probes`` and ``candidates`` have columns country_code and name (already
    lower-cased); NULL codes and names never pair.
    """
    pa = (probes.filter(F.col("country_code").isNotNull() & F.col("name").isNotNull())
          .select("country_code", F.col("name").alias("name_a")).distinct())
    pb = (candidates.filter(F.col("country_code").isNotNull() & F.col("name").isNotNull())
          .select("country_code", F.col("name").alias("name_b")).distinct())
    pairs = with_lcs(pa.join(pb, "country_code"), "name_a", "name_b")
    return pairs.withColumn("score", score_from_lcs(F.col("lcs"), F.col("name_a"), F.col("name_b")))


def name_similarity(stripped: DataFrame) -> DataFrame:
    """Similarity of every cedar name to every card name of the same country."""
    low = stripped.withColumn("name", F.lower("fixed_carrier"))
    pairs = similarity_pairs(low.filter(F.col("side") == CEDAR), low.filter(F.col("side") == "card"))
    return pairs.select("country_code", "name_a", "name_b", "score")


def _in_blocks(probes: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """Pairs of names within a country, dealt in blocks of about ``size`` names a side.

    ``probes`` (country_code, name_a, ...) and ``candidates`` (country_code, name_b, ...)
    hold distinct names.  Without blocks a country would be one task.
    """
    def blocks(names: DataFrame, column: str) -> DataFrame:
        return names.groupBy("country_code").agg(F.ceil(F.count("*") / size).alias(column))

    sizes = blocks(probes, "blocks_a").join(blocks(candidates, "blocks_b"), "country_code")

    def dealt(names: DataFrame, name: str, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(name), F.col(f"blocks_{own}")).alias(f"block_{own}")
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"blocks_{other}") - 1)).alias(f"block_{other}")
        return names.join(sizes, "country_code").select(*names.columns, block, copies)

    return dealt(probes, "name_a", "a", "b").join(dealt(candidates, "name_b", "b", "a"),
                                                  ["country_code", "block_a", "block_b"])


def promising_pairs(probes: DataFrame, candidates: DataFrame, cutoff: float, size: int = NAMES_PER_BLOCK) -> DataFrame:
    """Pairs of distinct names (country_code, name) of one country that can be a probe's best match.

    The characters that two names share bound their similarity from above.  The
    candidate with the highest bound is scored first; a pair stays only if its bound
    reaches that score and ``cutoff``.  Returns country_code, name_a and name_b.
    """
    known = F.col("country_code").isNotNull() & F.col("name").isNotNull()
    pa, pb = (names.filter(known).select("country_code", F.col("name").alias(f"name_{side}")).distinct()
              .withColumn(f"counts_{side}", character_counts(F.col(f"name_{side}")))
              for names, side in ((probes, "a"), (candidates, "b")))
    pairs = _in_blocks(pa, pb, size)
    a, b = F.col("name_a"), F.col("name_b")
    shared = shared_characters(F.col("counts_a"), F.col("counts_b"))
    pairs = (pairs.withColumn("bound", shared).filter(reaches_cutoff(F.col("bound"), a, b, cutoff))
             .select("country_code", "name_a", "name_b", score_from_lcs(F.col("bound"), a, b).alias("bound")))
    first = pairs.groupBy("country_code", "name_a").agg(F.max_by("name_b", F.struct("bound", "name_b")).alias("name_b"))
    floor = with_lcs(first, "name_a", "name_b").select("country_code", "name_a",
                                                       score_from_lcs(F.col("lcs"), a, b).alias("floor"))
    return pairs.join(floor, ["country_code", "name_a"]).filter("bound >= floor").select("country_code", "name_a", "name_b")


def best_matches(probes: DataFrame, candidates: DataFrame, cutoff: float) -> DataFrame:
    """Best candidate per probe within its country.

    ``probes``: probe_id, country_code, name.  ``candidates``: country_code,
    name, carrier, plmn.  The best candidate has the highest score, ties to the
    smallest name; it matches when score >= cutoff (exact integer test) and its
    name is non-empty.  Several card rows sharing the name resolve to the
    smallest (carrier, plmn).  Returns probe_id, score, matched_carrier,
    matched_country_code, NULL where there is no match.
    """
    a, b = F.col("name_a"), F.col("name_b")
    scored = with_lcs(promising_pairs(probes, candidates, cutoff), "name_a", "name_b")
    scored = scored.filter(reaches_cutoff(F.col("lcs"), a, b, cutoff) & (F.length(b) > 0))
    best = (scored.withColumn("score", score_from_lcs(F.col("lcs"), a, b)).groupBy("country_code", "name_a")
            .agg(F.min(F.struct(-F.col("score"), "name_b", "score")).alias("best"))
            .select("country_code", F.col("name_a").alias("name"), "best.name_b", "best.score"))
    rep = (candidates.filter(F.col("name").isNotNull() & F.col("country_code").isNotNull())
           .groupBy("country_code", F.col("name").alias("name_b"))
           .agg(F.min(F.struct("carrier", "plmn")).alias("c"))
           .select("country_code", "name_b", F.col("c.carrier").alias("matched_carrier")))
    matched = probes.join(best, ["country_code", "name"]).join(rep, ["country_code", "name_b"]).select(
        "probe_id", "score", "matched_carrier", F.col("country_code").alias("matched_country_code"))
    return probes.select("probe_id").join(matched, "probe_id", "left")


def fuzzy_best_match(stripped: DataFrame, card: DataFrame, cutoff: float = CEDAR_CUTOFF) -> DataFrame:
    """Best card carrier of the same country for each cedar row."""
    low = stripped.withColumn("name", F.lower("fixed_carrier"))
    probes = low.filter(F.col("side") == CEDAR).select(
        F.col("row_id").alias("probe_id"), "country_code", "name")
    m = best_matches(probes, card_candidates(card), cutoff)
    return m.select(F.col("probe_id").alias("row_id"), "score", "matched_carrier", "matched_country_code")


def card_candidates(card: DataFrame) -> DataFrame:
    """Card rows as match candidates: country_code, lower-cased name stripped as in
    ``stripped_names``, carrier, plmn."""
    name = F.lower(strip_tokens(F.col("carrier"), [F.col("country"), F.col("country_code"), *CARD_NOISE]))
    return card.select("country_code", name.alias("name"), "carrier", "plmn")


def merge_matched_feed(card_ab: DataFrame, cedar: DataFrame, matches: DataFrame) -> DataFrame:
    """Card A+B full-joined with cedar prices through the fuzzy matches (card_abc)."""
    m = (cedar.join(matches, "row_id")
         .select("country", "country_code", "carrier", "cedar_price", "matched_carrier",
                 "matched_country_code").distinct())
    m = m.select(*[F.col(c).alias(f"c_{c}") for c in m.columns])
    j = card_ab.join(m, (F.col("country_code") == F.col("c_matched_country_code"))
                     & (F.col("carrier") == F.col("c_matched_carrier")), "full")
    return j.select(
        F.coalesce("country", "c_country").alias("country"),
        F.coalesce("country_code", "c_country_code").alias("country_code"),
        F.coalesce("carrier", "c_carrier").alias("carrier"),
        "plmn", "alder_price", "birch_price", F.col("c_cedar_price").alias("cedar_price"))


def banded_feed(sheets: DataFrame, networks: DataFrame) -> DataFrame:
    """Dogwood lines as one row per (country, carrier) with three band prices and a code."""
    d = vendor_rows(sheets, DOGWOOD)
    aggs = [F.min(F.when(F.col("band").startswith(prefix), F.col("price"))).alias(name)
            for name, prefix in DOGWOOD_BANDS]
    g = d.groupBy("country", "carrier").agg(*aggs)
    nc = name_codes(networks).withColumnRenamed("country_name", "country")
    return g.join(nc, "country", "left").withColumnRenamed("name_code", "country_code")


def merge_banded_feed(card_abc: DataFrame, dogwood: DataFrame,
                      cutoff: float = DOGWOOD_CUTOFF) -> DataFrame:
    """card_abc full-joined with dogwood's band prices through fuzzy matches (card_abcd).

    Names on both sides drop their own country name, then code, before scoring.
    """
    probe_name = F.lower(strip_tokens(F.col("carrier"), [F.col("country"), F.col("country_code")]))
    # (country, carrier) is unique in the banded feed; its JSON form is a stable id.
    probes = (dogwood.withColumn("probe_id", F.to_json(F.struct("country", "carrier")))
              .withColumn("name", probe_name))
    cand = card_abc.select(
        "country_code",
        F.lower(strip_tokens(F.col("carrier"), [F.col("country"), F.col("country_code")])).alias("name"),
        "carrier", "plmn")
    m = best_matches(probes.select("probe_id", "country_code", "name"), cand, cutoff)
    d = probes.join(m, "probe_id").select(
        F.col("country").alias("d_country"), F.col("carrier").alias("d_carrier"),
        F.col("country_code").alias("d_code"), "matched_carrier",
        *[F.col(n) for n, _ in DOGWOOD_BANDS])
    j = card_abc.join(d, (F.col("country_code") == F.col("d_code"))
                      & (F.col("carrier") == F.col("matched_carrier")), "full")
    return j.select(
        F.coalesce("country", "d_country").alias("country"),
        F.coalesce("country_code", "d_code").alias("country_code"),
        F.coalesce("carrier", "d_carrier").alias("carrier"),
        "plmn", "alder_price", "birch_price", "cedar_price",
        *[F.col(n) for n, _ in DOGWOOD_BANDS])


def elm_rows(sheets: DataFrame) -> DataFrame:
    """Elm lines with a real carrier."""
    return vendor_rows(sheets, ELM).filter(F.col("carrier").isNotNull() & (F.col("carrier") != NOT_FOUND))


def listed_codes(elm: DataFrame) -> DataFrame:
    """(row_id, pos, code) per comma-separated element, spaces trimmed."""
    return elm.select("row_id", F.posexplode(F.split("plmns", ",")).alias("pos", "code")) \
        .withColumn("code", F.trim("code"))


LIST_COLUMNS = ["elm_row_id", "elm_carrier", "elm_plmns", "elm_price", "matched_plmn", "card_country",
                "card_country_code", "card_carrier", *PRICE_COLUMNS]


def first_list_match(sheets: DataFrame, card_abcd: DataFrame) -> DataFrame:
    """For each elm line, the first listed code the card knows and that card row.

    The card is first reduced to one row per PLMN: the smallest by country,
    carrier, code and prices, NULLs first.
    """
    elm = elm_rows(sheets)
    order = ["country", "carrier", "country_code", *PRICE_COLUMNS]
    card = (card_abcd.filter(F.col("plmn").isNotNull())
            .groupBy("plmn").agg(F.min(F.struct(*order)).alias("c"))
            .select(F.col("plmn").alias("card_plmn"), F.col("c.country").alias("card_country"),
                    F.col("c.country_code").alias("card_country_code"),
                    F.col("c.carrier").alias("card_carrier"),
                    *[F.col(f"c.{c}").alias(c) for c in PRICE_COLUMNS]))
    hits = (listed_codes(elm).join(card.select(F.col("card_plmn").alias("code")), "code", "left_semi")
            .groupBy("row_id").agg(F.min(F.struct("pos", "code")).alias("h"))
            .select("row_id", F.col("h.code").alias("matched_plmn")))
    j = (elm.select(F.col("row_id").alias("elm_row_id"), F.col("carrier").alias("elm_carrier"),
                    F.col("plmns").alias("elm_plmns"), F.col("price").alias("elm_price"))
         .join(hits.withColumnRenamed("row_id", "elm_row_id"), "elm_row_id", "left")
         .join(card, F.col("matched_plmn") == F.col("card_plmn"), "left"))
    return j.select(*LIST_COLUMNS)


def merge_list_feed(sheets: DataFrame, card_abcd: DataFrame, first: DataFrame) -> DataFrame:
    """First-match rows plus card rows that no elm list names (or with NULL plmn)."""
    named = listed_codes(elm_rows(sheets)).select(F.col("code").alias("plmn")).distinct()
    unnamed = card_abcd.join(named, "plmn", "left_anti")
    appended = unnamed.select(
        F.lit(None).cast("bigint").alias("elm_row_id"), F.lit(None).cast("string").alias("elm_carrier"),
        F.lit(None).cast("string").alias("elm_plmns"), F.lit(None).cast("double").alias("elm_price"),
        F.col("plmn").alias("matched_plmn"), F.col("country").alias("card_country"),
        F.col("country_code").alias("card_country_code"), F.col("carrier").alias("card_carrier"),
        *PRICE_COLUMNS)
    return first.select(*LIST_COLUMNS).unionByName(appended)


def band_columns(sheets: DataFrame) -> DataFrame:
    """Distinct band headers with their safe column name and a collision flag."""
    b = sheets.filter(F.col("band").isNotNull()).select("band").distinct()
    b = b.withColumn("column_name", safe_column_name(F.col("band")))
    w = Window.partitionBy("column_name")
    return b.withColumn("collides", F.count(F.lit(1)).over(w) > 1)


def rate_sheet_checks(sheets: DataFrame) -> DataFrame:
    """First failing reason per rate-sheet line (NULL when it passes)."""
    carrier = F.col("carrier")
    missing_carrier = carrier.isNull() | (strip_space(carrier) == "") | (carrier == NOT_FOUND)
    missing_price = F.col("price").isNull() | (F.col("price") <= 0)
    v = F.col("vendor")
    codes = (F.when(v == ALDER, F.array(F.col("plmns")))
             .when(v == BIRCH, F.split("plmns", "/"))
             .when(v == ELM, F.transform(F.split("plmns", ","), lambda x: F.trim(x))))
    bad_code = F.exists(codes, lambda x: ~x.rlike(r"^[0-9]{5,6}\z"))
    bad_plmn = v.isin(ALDER, BIRCH, ELM) & (F.col("plmns").isNull() | bad_code)
    content = ["vendor", "country", "carrier", "plmns", "availability", "band", "price", "currency"]
    w = Window.partitionBy(*content).orderBy("row_id")
    dup = F.row_number().over(w) > 1
    reason = (F.when(missing_carrier, "missing_carrier").when(missing_price, "missing_price")
              .when(bad_plmn, "bad_plmn").when(dup, "duplicate_line"))
    return sheets.withColumn("reason", reason)


def vendor_quotes(sheets: DataFrame) -> DataFrame:
    """(vendor, plmn, price) quotes of the vendors that list codes, USD per MB."""
    a = vendor_rows(sheets, ALDER).select("vendor", F.col("plmns").alias("plmn"), "price")
    b = vendor_rows(sheets, BIRCH).select("vendor", F.explode(F.split("plmns", "/")).alias("plmn"),
                                          birch_usd(F.col("price")).alias("price"))
    e = elm_rows(sheets).select("vendor", F.explode(F.split("plmns", ",")).alias("plmn"), "price") \
        .withColumn("plmn", F.trim("plmn"))
    q = a.unionByName(b).unionByName(e)
    return q.filter(F.col("price").isNotNull() & (F.col("price") > 0)
                    & F.col("plmn").isNotNull() & (F.col("plmn") != ""))


def cheapest_vendor_price(sheets: DataFrame) -> DataFrame:
    """Cheapest quote per PLMN with its vendor, distinct vendors and quote count."""
    q = vendor_quotes(sheets)
    g = q.groupBy("plmn").agg(F.min(F.struct("price", "vendor")).alias("m"),
                              F.count_distinct("vendor").alias("vendors"),
                              F.count(F.lit(1)).alias("quotes"))
    return g.select("plmn", F.col("m.price").alias("cheapest_price"), F.col("m.vendor").alias("vendor"),
                    "vendors", "quotes")


def vendor_price_changes(sheets: DataFrame, archive: DataFrame) -> DataFrame:
    """Quotes that differ between the current load and the last archived one.

    A vendor's price for a network code is its smallest quote in a load.  The
    change is raised, lowered, added (no old price) or withdrawn (no new price).
    """
    last = archive.agg(F.max("loaded_on").alias("loaded_on"))
    old, new = (vendor_quotes(load).groupBy("plmn", "vendor").agg(F.min("price").alias(name))
                for load, name in ((archive.join(last, "loaded_on", "left_semi"), "old_price"), (sheets, "new_price")))
    change = (F.when(F.col("old_price").isNull(), "added").when(F.col("new_price").isNull(), "withdrawn")
              .when(F.col("new_price") > F.col("old_price"), "raised").otherwise("lowered"))
    both = old.join(new, ["plmn", "vendor"], "full").filter(~F.col("old_price").eqNullSafe(F.col("new_price")))
    return both.select("plmn", "vendor", "old_price", "new_price", change.alias("change"))


def vendor_sourcing_cost(billable: DataFrame, sheets: DataFrame) -> DataFrame:
    """What each country's roaming usage would cost at each vendor's current rates.

    A vendor's price for an MCC (the first three characters of a network code) is
    its smallest quote there.  ``covered_gb`` and the cost only count MCCs that
    the vendor quotes; ``usage_gb`` is the country's whole roaming usage.
    """
    prices = (vendor_quotes(sheets).groupBy("vendor", F.substring("plmn", 1, 3).alias("mcc"))
              .agg(F.min("price").alias("price")))
    used = (billable.filter("is_local = false and usage_gb is not null")
            .groupBy("country_code", "mcc").agg(F.sum("usage_gb").alias("gb"))
            .withColumn("usage_gb", F.sum("gb").over(Window.partitionBy("country_code"))))
    priced = used.join(prices, "mcc").groupBy("country_code", "vendor").agg(
        F.first("usage_gb").alias("usage_gb"), F.sum("gb").alias("covered_gb"),
        F.sum(F.col("gb") * 1024 * F.col("price")).alias("cost_usd"))
    return priced.withColumn("usd_per_gb", F.try_divide("cost_usd", "covered_gb"))
