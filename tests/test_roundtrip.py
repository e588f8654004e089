"""Decoding inverts encoding, for random values, in one Spark job per property."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nametrail.functions import abi
from tests import builders as b

SETTINGS = settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=300),
            st.binary(max_size=200),
            st.one_of(st.integers(0, 2**70), st.integers(min_value=0, max_value=2**256 - 1)),
        ),
        min_size=50,
        max_size=50,
    )
)
def test_decode_inverts_encode(spark, values):
    rows = [(b.encode(("string", s), ("bytes", raw), ("uint", n)),) for s, raw, n in values]
    df = spark.createDataFrame(rows, "data string")
    df = abi.with_dynamic(abi.with_dynamic(df, 0, "_s"), 1, "_b")
    out = df.select(
        abi.utf8_text(abi.dynamic_hex("_s")).alias("s"),
        abi.dynamic_hex("_b").alias("raw"),
        abi.uint_text(abi.word(F.col("data"), 2)).alias("n_text"),
        abi.uint_decimal(abi.word(F.col("data"), 2)).alias("n_dec"),
        abi.uint_long(abi.word(F.col("data"), 2)).alias("n_long"),
    ).collect()
    for (s, raw, n), r in zip(values, out):
        assert r.s == s
        assert r.raw == raw.hex()
        assert r.n_text == str(n)
        assert r.n_dec == (n if n < 10**38 else None)
        assert r.n_long == (n if n < 2**63 else None)
