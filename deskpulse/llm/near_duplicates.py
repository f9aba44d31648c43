"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Comparing all fingerprints is avoided by a coarser space: a fingerprint's 64
bits are cut into 32 segments, and the number of set bits in each segment
gives a point on a grid.  Flipping one bit moves the point by one step, so
fingerprints two bits apart lie at most two steps apart, and both reach some
common grid point within one step.  Only grid points reached by several
fingerprints are looked at again, bit by bit: two fingerprints are linked if
flipping at most one bit of each gives the same word.  Words name the links
of whole groups, so no pairs within a group are listed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.storage import small_batches, stored
from deskpulse.operators.clusters import component_labels

SHINGLE_SEED = 42
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
EVEN_BITS = 0x5555555555555555
BLOCK = 1 << 16


def simhash(text: bytes, words_per_shingle: int) -> int:
    """64-bit fingerprint of UTF-8 text as a signed number.

    A bit is set if it is set in more than half of the hashes of all word
    shingles, repeats included.  Texts with fewer words than a shingle have
    one, all their words; texts without words have fingerprint 0.
    """
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words_per_shingle, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    n = len(words) - k + 1
    hashes = np.fromiter((digest(joined[a:b], SHINGLE_SEED) for a, b in spans), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, BLOCK):
        part = hashes[at : at + BLOCK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """SimHash fingerprint of a text column as a long; null counts as no words."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t or b"", words_per_shingle) for t in texts], dtype="int64")

    return compute(text.cast("binary"))


def _grid_point(word: Column) -> Column:
    """Set bits in each pair of bits, kept as 32 two-bit numbers in one long."""
    low = word.bitwiseAND(F.lit(EVEN_BITS))
    high = F.shiftrightunsigned(word, 1).bitwiseAND(F.lit(EVEN_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def _links(prints: DataFrame) -> DataFrame:
    """Edges (src, dst) that connect all fingerprints at most two bits apart; `prints` has distinct `print`."""
    near = prints.select("print", _grid_point(F.col("print")).alias("point"), F.explode(F.sequence(
        F.lit(-32), F.lit(32))).alias("step"))  # 0 stays, s steps up in segment s, -s steps down in segment s
    near = near.withColumn("bit", (F.abs("step") - 1) * 2)
    held = F.expr("shiftrightunsigned(point, bit) & 3")
    near = near.filter((F.col("step") == 0) | ((F.col("step") > 0) & (held < 2)) | ((F.col("step") < 0) & (held > 0)))
    # Counting 0, 1, 2 in two bits, a step between 0 and 1 flips the low bit and one between 1 and 2 flips both.
    reached = F.expr("""
        CASE WHEN step = 0 THEN point ELSE
            point ^ shiftleft(if((shiftrightunsigned(point, bit) & 3) = if(step > 0, 0, 1), 1L, 3L), bit) END""")
    near = near.select("print", "step", "bit", reached.alias("point"))
    shared = near.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("point"))).filter("_n > 1")
    # The words one flip away that lie on the shared grid point: clear bits are set when stepping up, set bits cleared.
    words = F.expr("""
        CASE WHEN step = 0 THEN array(print) ELSE
            transform(filter(array(bit, bit + 1), b -> (shiftrightunsigned(print, b) & 1) = if(step > 0, 0, 1)),
                      b -> print ^ shiftleft(1L, b)) END""")
    met = shared.select("print", F.explode(words).alias("word"))
    hub = met.withColumn("hub", F.min("print").over(Window.partitionBy("word")))
    return hub.filter("print != hub").select(F.col("print").alias("src"), F.col("hub").alias("dst")).distinct()


def near_duplicates(docs: DataFrame, text: str, id: str, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by at most two differing bits.

    Adds fingerprint (long), component_id (the smallest `id` of the group) and
    is_first (true for one row of each group, that of the smallest id).  Null
    and wordless texts share fingerprint 0.  Equal rows are separate members.
    Null ids come last; a group of null ids only has a null component_id.
    Columns of these names in the input are replaced.  The grid search is
    built for `max_bits` of 2, the only value accepted.
    """
    if max_bits != 2:
        raise ValueError("near_duplicates links fingerprints at 2 or fewer differing bits")
    kept = [c for c in docs.columns if c not in ("fingerprint", "component_id", "is_first")]
    printed = docs.select(
        F.struct(*kept).alias("_doc"), F.col(id).alias("_id"), F.monotonically_increasing_id().alias("_row"),
        fingerprint(F.col(text), words_per_shingle).alias("print"),
    )
    with small_batches(docs.sparkSession):
        rows = stored(printed, "fingerprints")
    first = F.min(F.struct(F.col("_id").isNull().alias("_none"), "_id", "_row"))
    prints = stored(rows.groupBy("print").agg(first.alias("_first")), "distinct-fingerprints")
    edges = stored(_links(prints.select("print")), "fingerprint-links")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = prints.join(component_labels(edges, ends), F.col("print") == F.col("node"), "left").select(
        "print", "_first", F.coalesce("label", "print").alias("_root")
    )
    leaders = groups.groupBy("_root").agg(F.min("_first").alias("_leader"))
    found = groups.select("print", "_root").join(leaders, "_root").select("print", "_leader")
    return rows.join(found, "print").select(
        "_doc.*", F.col("print").alias("fingerprint"), F.col("_leader._id").alias("component_id"),
        (F.col("_row") == F.col("_leader._row")).alias("is_first"),
    )
