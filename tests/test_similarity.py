import random

from pyspark.sql import functions as F

from simlytics.functions import similarity as SIM


def test_bit_parallel_lcs_matches_dynamic_program(spark):
    rnd = random.Random(5)
    alphabet = "abcde fgh"
    pairs = [("", ""), ("", "abc"), ("abc", "abc"), ("abc", "cba"), ("telco one", "one telco")]
    for _ in range(300):
        la, lb = rnd.randint(0, 30), rnd.randint(0, 80)
        pairs.append(("".join(rnd.choice(alphabet) for _ in range(la)),
                      "".join(rnd.choice(alphabet) for _ in range(lb))))
    for _ in range(20):  # both sides longer than one machine word
        pairs.append(("".join(rnd.choice(alphabet) for _ in range(90)),
                      "".join(rnd.choice(alphabet) for _ in range(120))))
    df = spark.createDataFrame(pairs, "a string, b string")
    got = SIM.with_lcs(df, "a", "b").collect()
    assert len(got) == len(pairs)
    for r in got:
        assert r.lcs == SIM.lcs_dp(r.a, r.b), (r.a, r.b)


def test_score_is_symmetric_and_bounded(spark):
    df = spark.createDataFrame([("vodafone", "vodafone es"), ("vodafone es", "vodafone"), ("", "")],
                               "a string, b string")
    scored = SIM.with_lcs(df, "a", "b").withColumn(
        "score", SIM.score_from_lcs(F.col("lcs"), F.col("a"), F.col("b"))).collect()
    by_pair = {(r.a, r.b): r.score for r in scored}
    assert by_pair[("vodafone", "vodafone es")] == by_pair[("vodafone es", "vodafone")]
    assert abs(by_pair[("vodafone", "vodafone es")] - 200 * 8 / 19) < 1e-9
    assert by_pair[("", "")] == 0.0
