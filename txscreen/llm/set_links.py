"""Links between texts that share most of their word shingles, exact for any Jaccard threshold.

Equal sets count once. Sets of one family, near copies of a common pivot, are
linked first. All others are found through an index: each set is listed under
its rarest shingles, and lists are cut into blocks by set size and position, so
that blocks that cannot reach the threshold never meet. A family is compared
with another set by way of its pivot: the answer for a member is the pivot's
answer, corrected by the few shingles in which the member differs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscreen.llm.batches import in_small_batches
from txscreen.llm.components import components
from txscreen.llm.shingles import mix, shingle_sets
from txscreen.session import stage

# Counters of the sketch that finds common shingles; its size is the same for any corpus.
COUNTERS = 1 << 18
SLICES = 64
# Hashes under which possible pivots of a set are looked up.
PIVOTS = 3
# Shingles of a family, and visitors, that one task compares at once.
FAMILY_SHINGLES, VISITORS = 1 << 20, 2000
# Size up to which a table of ids is broadcast; a larger one is joined by a shuffle.
BROADCAST_BYTES = 64 << 20
# Earlier shingles that tell whether two sets have met before in the index.
EARLIER = 2
# Families of up to so many sets are compared by the parities of each set before any set is fetched.
FEW = 16


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """For each counter, how far its shingles exceed the average: 0 for most, more for common shingles.

    Counts run over all texts; the sums of SLICES slices are added up in Spark.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sets = shingle_sets(batch["text"], size)
            if sets:
                total += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pd.DataFrame({"slice": range(SLICES), "counts": [c.tobytes() for c in np.split(total, SLICES)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["slice"], batch["counts"]):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"slice": list(sums), "counts": [c.tobytes() for c in sums.values()]})

    form = "slice int, counts binary"
    parts = docs.select("text").mapInPandas(count, form).repartition(SLICES, "slice").mapInPandas(add, form).collect()
    counts = np.zeros((SLICES, COUNTERS // SLICES))
    for part in parts:  # SLICES rows
        counts[part["slice"]] = np.frombuffer(part["counts"], np.int64)
    counts = counts.ravel()
    usual = np.median(counts)
    above = (counts - usual) / (6 * np.sqrt(usual + 1))
    return np.where(above > 1, np.log2(np.maximum(above, 1)).astype(np.int64) + 1, 0).astype(np.uint8)


def small(rows: DataFrame) -> DataFrame:
    """Mark a stored table of numbers and digests for broadcast if it takes at most BROADCAST_BYTES in memory."""
    # A hashed row has 24 bytes besides its columns, and its buffer may be half empty.
    width = 2 * (24 + sum(48 if field.dataType.typeName() == "string" else 8 for field in rows.schema))
    return F.broadcast(rows) if rows.count() * width <= BROADCAST_BYTES else rows


def _parity(found: np.ndarray) -> bytes:
    """For each of at least four places a shingle, whether an odd number of shingles falls there."""
    places = max(64, 4 << (len(found) - 1).bit_length()) if len(found) else 64
    odd = np.bincount((found & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A number of shingles that two sets differ in at least, from their parities; the longer one is folded."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Leave out the pairs (home, guest) of families in which parities prove that all sets differ too much.

    ``sets`` has family, n and parity of every different set of the families
    with up to FEW sets; pairs with other families stay.
    """

    @F.pandas_udf("boolean")
    def able(n: pd.Series, a: pd.Series, m: pd.Series, b: pd.Series) -> pd.Series:
        shared = [(x + y - least_difference(p, q)) / 2 if p and q else x + y for x, p, y, q in zip(n.fillna(0), a, m.fillna(0), b)]
        need = (n.fillna(0) + m.fillna(0)) * percent / (100 + percent)
        return pd.Series(shared) >= need - 1e-6

    sides = [sets.select(F.col("family").alias(c), F.col("n").alias(f"{c}_n"), F.col("parity").alias(f"{c}_parity")) for c in ("home", "guest")]
    known = pairs.join(sides[0], "home", "left").join(sides[1], "guest", "left")
    return known.filter(able("home_n", "home_parity", "guest_n", "guest_parity")).select("home", "guest").distinct()


def describe_sets(docs: DataFrame, common: np.ndarray, size: int, percent: int) -> DataFrame:
    """id, n (shingles), digest, pivots, parity and prefix of each text's set.

    The prefix holds the first shingles of the set, rare ones before common
    ones: two sets that reach the threshold have one of them in common.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for found in shingle_sets(batch["text"], size):
                n = len(found)
                spread = mix(found)
                order = np.argsort(common[found % np.uint64(COUNTERS)], kind="stable")
                prefix = found[order[: n - -(-percent * n // 100) + 1 if n else 0]]
                salted = [mix(found ^ np.uint64(k + 1)) for k in range(PIVOTS)] if n else []
                digest = f"{int(spread.sum()):x}-{int(np.bitwise_xor.reduce(spread)):x}"
                rows.append((n, digest, np.array([x.min() for x in salted], np.uint64).view(np.int64), _parity(found), prefix.view(np.int64)))
            yield pd.DataFrame(rows, columns=["n", "digest", "pivots", "parity", "prefix"]).assign(id=batch["id"].to_numpy())

    return docs.mapInPandas(describe, "n long, digest string, pivots array<long>, parity binary, prefix array<long>, id long")


def _compare(percent: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Compare the visitors of each home with the home's family; both come as texts' sets."""

    def meets(inter: np.ndarray, a: np.ndarray | int, b: int) -> np.ndarray:
        return 100 * inter >= percent * (a + b - inter)

    def compare(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, group in rows.sort_values(["home", "visits", "id"]).groupby("home"):
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
            ids, family = group["id"].to_numpy(), int((~group["visits"]).sum())
            if not family:
                continue
            pivot, members = sets[0], sets[:family]
            sizes = np.array([len(m) for m in members])
            more = [np.setdiff1d(m, pivot, assume_unique=True) for m in members[1:]]
            less = [np.setdiff1d(pivot, m, assume_unique=True) for m in members[1:]]
            changes = np.concatenate([np.zeros(0, np.uint64), *more, *less])
            owner = np.repeat(np.tile(np.arange(1, family), 2), [len(c) for c in (*more, *less)])
            sign = np.repeat([1, -1], [sum(map(len, more)), sum(map(len, less))])
            gain = max(map(len, more), default=0)
            for guest, own in zip(ids[family:], sets[family:]):
                base = len(np.intersect1d(pivot, own, assume_unique=True))
                if not meets(np.array(min(base + gain, len(own))), int(sizes.min()), len(own)):
                    continue
                hit = own[np.minimum(np.searchsorted(own, changes), len(own) - 1)] == changes
                inter = base + np.bincount(owner[hit], weights=sign[hit], minlength=family)
                linked = np.flatnonzero(meets(inter, sizes, len(own)))
                if len(linked):
                    links.append((ids[linked[0]], guest))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def _dealt(among: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(among))


def _all_of(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _verified(pairs: DataFrame, members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between families: at least one for each pair (home, guest) in which any two sets reach the threshold.

    ``members`` has family, id and n of every different set; a family that is
    not listed is a single set.
    """
    listed = stage(members.select("family", "id", "n"), "members")
    totals = listed.groupBy("family").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles"))
    # The larger family stays at home.
    named = pairs.join(totals.select(F.col("family").alias("home"), F.struct("sets", "family").alias("h")), "home")
    named = named.join(totals.select(F.col("family").alias("guest"), F.struct("sets", "family").alias("g")), "guest")
    turned = stage(named.select(F.greatest("h", "g")["family"].alias("home"), F.least("h", "g")["family"].alias("guest")), "pairs")
    visits = turned.join(listed.withColumnRenamed("family", "guest"), "guest").select("home", "id")
    crowd = visits.groupBy("home").agg(F.ceil(F.count("*") / VISITORS).alias("halls"))
    crowd = crowd.join(totals.select(F.col("family").alias("home"), F.ceil(F.col("shingles") / FAMILY_SHINGLES).alias("parts")), "home")
    crowd = stage(crowd, "homes")
    inside = listed.withColumnRenamed("family", "home").join(crowd, "home").withColumn("part", _dealt("parts")).withColumn("hall", _all_of("halls"))
    guests = visits.join(crowd, "home").withColumn("hall", _dealt("halls")).withColumn("part", _all_of("parts"))
    columns = ("home", "part", "hall", "id")
    seats = inside.select(*columns, F.lit(False).alias("visits")).unionByName(guests.select(*columns, F.lit(True).alias("visits")))
    seats = stage(seats.withColumn("home", F.xxhash64("home", "part", "hall")).select("home", "id", "visits"), "seats")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch["text"], size)]
            yield pd.DataFrame({"id": batch["id"], "shingles": found})

    needed = stage(seats.select("id").distinct(), "needed")
    fetched = stage(docs.join(small(needed), "id", "left_semi").mapInPandas(sets, "id long, shingles binary"), "sets")
    bins = 1 + seats.count() // 2000
    seated = seats.join(fetched, "id").withColumn("bin", F.pmod("home", F.lit(bins)))
    return seated.groupBy("bin").applyInPandas(_compare(percent), "a long, b long")


def _index_pairs(listed: DataFrame, percent: int) -> DataFrame:
    """Pairs of families that share a shingle of their prefixes and may reach the threshold."""
    share = percent / 100
    entries = listed.select("id", "family", "n", F.posexplode("prefix").alias("pos", "shingle"))
    shared = entries.groupBy("shingle").agg(F.min("family").alias("low"), F.max("family").alias("high")).filter("low < high")
    shared = stage(shared.select("shingle"), "shared")
    kept = entries.join(small(shared), "shingle").groupBy("id", "family", "n").agg(F.sort_array(F.collect_list(F.struct("pos", "shingle"))).alias("own"))
    opened = kept.select("family", "n", "own.shingle", F.posexplode("own").alias("k", "at"))
    earlier = F.slice("shingle", F.lit(1), F.least("k", F.lit(EARLIER)))
    block = F.floor(F.log("n") / -np.log(share))
    lists = opened.select("family", "n", F.col("at.shingle").alias("key"), (F.col("n") - F.col("at.pos")).alias("rest"), earlier.alias("earlier"), block.alias("block"))
    lists = lists.groupBy("key", "block", "family").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("rest").alias("rest"),
        F.when(F.count("*") == 1, F.first("earlier")).alias("earlier"),
    )
    lists = stage(lists, "lists")
    x = lists.withColumn("meets", F.explode(F.array("block", F.col("block") + 1))).alias("x")
    y = lists.alias("y")
    ordered = (F.col("x.block") < F.col("y.block")) | (F.col("x.family") < F.col("y.family"))
    needed = (F.col("x.least") + F.col("y.least")) * (share / (1 + share)) - 1e-6
    able = (F.least("x.rest", "y.rest") >= needed) & (F.col("x.most") >= F.col("y.least") * share - 1e-6)
    met = F.coalesce(F.arrays_overlap("x.earlier", "y.earlier"), F.lit(False))
    here = (F.col("x.key") == F.col("y.key")) & (F.col("x.meets") == F.col("y.block"))
    pairs = x.join(y, here & (F.col("x.family") != F.col("y.family")) & ordered & able & ~met)
    return pairs.select(F.least("x.family", "y.family").alias("home"), F.greatest("x.family", "y.family").alias("guest")).distinct()


def link_texts(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose shingle sets reach a Jaccard similarity of ``percent`` / 100.

    ``key`` is an integer that is unique and not null. Returns key, n_shingles
    and component_id, the smallest key reachable by links, for every row. A
    null or blank text has no shingle and is linked with nothing.
    """
    rows = in_small_batches(docs).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = stage(describe_sets(rows, common_shingles(rows, size), size, percent), "described")
    full = sets.filter("n > 0")
    copies = full.groupBy("digest", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    copies = stage(copies, "copies")
    narrow = full.select("id", "n", "digest", "pivots", "parity").join(small(copies), ["digest", "n"], "left")
    narrow = stage(narrow.select("id", "n", F.coalesce("first", "id").alias("first"), "pivots", "parity"), "narrow")
    different = narrow.filter("id = first")

    # Families are only a head start: whatever they miss is found through the index.
    looked_up = different.select("id", "n", F.posexplode("pivots").alias("k", "pivot"))
    pivots = looked_up.groupBy("k", "pivot").agg(F.min(F.struct("id", "n")).alias("home"))
    near = (F.least("n", "home.n") * 100 >= F.greatest("n", "home.n") * percent) & (F.col("id") != F.col("home.id"))
    met = looked_up.join(pivots, ["k", "pivot"]).filter(near).groupBy(F.col("home.id").alias("home"), F.col("id").alias("guest")).count()
    pairs = met.filter("count > 1").select("home", "guest")
    single = different.select(F.col("id").alias("family"), "id", "n", "parity")
    links = _verified(_promising(pairs, single, percent), single, rows, size, percent)
    equal = narrow.filter("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    families = stage(components(links.unionByName(equal)).withColumnRenamed("component_id", "family"), "families")
    families = small(families)

    member = F.coalesce("family", "id").alias("family")
    named = full.select("id", "n", "prefix").join(families, F.col("id") == F.col("node"), "left").select("id", "n", "prefix", member)
    grouped = different.join(families, F.col("id") == F.col("node"), "left").select("id", "n", "parity", member)
    large = stage(grouped.groupBy("family").count().filter(F.col("count") > FEW).select("family"), "large")
    few = grouped.join(small(large), "family", "left_anti")
    found = _verified(_promising(_index_pairs(named, percent), few, percent), grouped, rows, size, percent)
    for end in ("a", "b"):
        found = found.join(families.select(F.col("node").alias(end), F.col("family").alias(f"{end}_family")), end, "left")
    joined = components(found.select(F.coalesce("a_family", "a").alias("a"), F.coalesce("b_family", "b").alias("b")))
    whole = sets.select("id", "n").join(families, F.col("id") == F.col("node"), "left").select("id", "n", member)
    found = whole.join(joined, F.col("family") == F.col("node"), "left")
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "family").alias("component_id"))
