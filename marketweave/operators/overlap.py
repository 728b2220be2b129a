"""Set overlap and similarity joins, such as between product audiences or user baskets.

Each *owner* has a set of *members*. A self-join on member is quadratic in the highest member
frequency: one crawler would pair every product with every other. Members are therefore split:

* A *rare* member (``quiet`` in column and parameter names) belongs to at most
  ``MAX_RARE_MEMBER_FREQUENCY`` owners. All pairs of its owners become candidates, at a bounded
  cost per input row.
* A *frequent* member (``busy`` in column names) generates no candidates by itself. It is looked
  up during verification, for the pairs that could still qualify.

Pairs that share only frequent members are found separately, using the cheaper strategy for each
owner (following Deng, Tao and Li, 2018):

* A *light* owner has few frequent members, so their subsets are enumerated. Light owners are
  joined only on subsets large enough to meet the threshold, so their cost does not grow with
  member frequency.
* A *heavy* owner has more subsets than potential matches, so it is joined on individual members.
  If a small false negative rate is allowed, it is joined on MinHash LSH bands instead, so sets
  with only a member or two in common rarely become candidates.

No member is dropped, and all counts are exact. Until the final step, owner ids are replaced by
their rank in id order, which is much cheaper to shuffle.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketweave.functions.measures import all_not_null
from marketweave.operators.joins import spread_join
from marketweave.operators.lists import explode_and_repartition
from marketweave.operators.ranking import with_global_rank, top_k_per_group
from marketweave.storage.scratch import materialize_with_metrics, written

MAX_RARE_MEMBER_FREQUENCY = 128

# Maximum number of frequent members whose subsets are enumerated from a single row.
LIGHT_OWNER_LIMIT = 18

# MinHash values per LSH band, and roughly how many members of one owner each task hashes.
LSH_BAND_ROWS = 3
_MEMBERS_PER_TASK = 4_096

# Candidate pair columns: the owner, set size and frequent member count of each side.
_SIDE_COLUMNS = ("owner", "size", "busy")
_PAIR_COLUMNS = [f"{name}_{side}" for side in "ab" for name in _SIDE_COLUMNS]


def most_shared(
    rows: DataFrame,
    owner: str,
    member: str,
    k: int,
    min_common: int = 2,
    quiet_limit: int = MAX_RARE_MEMBER_FREQUENCY,
) -> DataFrame:
    """Return each set's top ``k`` matches by overlap, as ``(owner, rank, other, common)``."""
    if min_common < 2:
        raise ValueError(
            "min_common must be at least 2, or one busy member would relate all sets"
        )
    memberships, owner_ids, cooccurrences = _build_memberships(
        rows, owner, member, quiet_limit, min_common
    )
    min_overlap = lit(min_common)
    rare_candidates = _rare_member_candidates(memberships, min_overlap, cooccurrences)
    candidates = rare_candidates.unionByName(
        _top_candidates_by_frequent_members(memberships, k, min_common)
    )
    pairs = _count_common(candidates, memberships, min_overlap)
    symmetric_pairs = pairs.selectExpr(
        "stack(2, owner_a, owner_b, owner_b, owner_a) AS (owner, other)", "common"
    )
    ranked = top_k_per_group(symmetric_pairs, ["owner"], k, [desc("common"), "other"])
    return _restore_owner_ids(
        ranked.select("owner", "rank", "other", "common"), owner_ids, "other", "owner"
    )


def similar_sets(
    rows: DataFrame,
    owner: str,
    member: str,
    min_jaccard: Fraction,
    min_common: int,
    quiet_limit: int = MAX_RARE_MEMBER_FREQUENCY,
    miss_risk: float = 0.0,
) -> DataFrame:
    """Return ``(owner_a, owner_b, common, jaccard)`` for the pairs that meet both thresholds.

    Each qualifying pair is missed with probability at most ``miss_risk``, so the default is exact.
    """
    if miss_risk < 0 or (miss_risk and min_jaccard <= 0):
        raise ValueError(
            "miss_risk cannot be negative, and needs a min_jaccard above zero"
        )
    memberships, owner_ids, cooccurrences = _build_memberships(
        rows, owner, member, quiet_limit, min_common
    )

    def build_min_overlap_sql(ratio: Fraction, size_sql: str) -> str:
        numerator, denominator = ratio.as_integer_ratio()
        return f"greatest({min_common}, (({size_sql}) * {numerator} + {denominator - 1}) DIV {denominator})"

    # Express the thresholds as common member counts, using integer arithmetic to stay exact.
    min_owner_overlap = build_min_overlap_sql(min_jaccard, "size")
    min_pair_overlap = build_min_overlap_sql(
        min_jaccard / (1 + min_jaccard), "size_a + size_b"
    )
    eligible = memberships.withColumn("needed", expr(min_owner_overlap)).filter(
        "busy >= needed"
    )
    frequent = eligible.filter("reach IS NOT NULL")
    heavy_candidates = (
        _lsh_candidates(eligible, min_jaccard, miss_risk)
        if miss_risk
        else _prefix_filter_candidates(frequent)
    )
    frequent_candidates = _subset_candidates(
        frequent.filter("light"), min_pair_overlap
    ).unionByName(heavy_candidates)
    size_filtered = frequent_candidates.filter(
        f"least(size_a, size_b) >= {min_pair_overlap}"
    )
    candidates = _rare_member_candidates(
        memberships, expr(min_pair_overlap), cooccurrences
    ).unionByName(size_filtered)
    similar_pairs = _count_common(
        candidates, memberships, expr(min_pair_overlap)
    ).selectExpr(
        "owner_a", "owner_b", "common", "common / (size_a + size_b - common) AS jaccard"
    )
    return _restore_owner_ids(similar_pairs, owner_ids, "owner_a", "owner_b")


def _restore_owner_ids(
    rows: DataFrame, owner_ids: DataFrame, *columns: str
) -> DataFrame:
    """Replace the owner ranks in ``columns`` with the original owner ids."""
    restored = materialized = written(rows)
    for column in columns:
        joined = spread_join(
            restored, owner_ids.toDF(column, "name"), [column], census=materialized
        )
        restored = joined.withColumn(column, col("name")).select(*rows.columns)
    return restored


def _build_memberships(
    rows: DataFrame, owner: str, member: str, quiet_limit: int, min_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return distinct ``(owner, member)`` rows with statistics, for sets of ``min_size`` or more.

    Also returns the owner rank-to-id mapping and the total number of owner co-occurrences
    across rare members.

    ``reach`` is a frequent member's owner count, and null for a rare member. ``size`` and ``busy``
    count the owner's total and frequent members; ``signature`` is a 128-bit digest of the latter.
    An owner is ``light`` if it has fewer subsets than potential matches, excluding matches on its
    most frequent member.
    """
    pairs = written(
        rows.filter(all_not_null(owner, member))
        .select(owner, member)
        .toDF("owner", "member")
        .distinct()
    )
    frequencies, metrics = materialize_with_metrics(
        pairs.groupBy("member").agg(F.count("*").alias("reach")),
        written,
        meetings=expr(f"sum(if(reach <= {quiet_limit}, reach * (reach - 1) DIV 2, 0))"),
    )
    tagged = spread_join(
        pairs, written(frequencies.filter(f"reach > {quiet_limit}")), ["member"], "left"
    )
    signature_parts = [
        f"bit_xor(if(reach IS NULL, NULL, xxhash64({seed}, member)))" for seed in (1, 2)
    ]
    match_count_sql = "coalesce(sum(reach) - max(reach), 0)"
    owners = tagged.groupBy("owner").agg(
        F.count("*").alias("size"),
        F.count("reach").alias("busy"),
        array(*map(expr, signature_parts)).alias("signature"),
        expr(
            f"count(reach) <= {LIGHT_OWNER_LIMIT} AND pow(2, count(reach)) <= {match_count_sql} AS light"
        ),
    )
    owners = with_global_rank(written(owners.filter(f"size >= {min_size}")), ["owner"])
    enriched = spread_join(tagged, owners, ["owner"], census=pairs).withColumns(
        {
            "owner": col("rank"),
            "signature": when(all_not_null("reach"), col("signature")),
        }
    )
    return (
        written(enriched.drop("rank")),
        owners.select("rank", "owner"),
        metrics["meetings"] or 0,
    )


def _alias_side_columns(side: str) -> list[str]:
    return [f"{name} AS {name}_{side}" for name in _SIDE_COLUMNS]


def _rare_member_candidates(
    memberships: DataFrame, needed: Column, meetings: int
) -> DataFrame:
    """Return one candidate, with its rare member overlap, per pair that could reach ``needed``.

    Each owner receives an array of the larger owners of each of its members, and pairs are counted
    locally. The many low-overlap pairs are thus pruned without ever being shuffled as rows.
    """
    larger_owners = (
        memberships.filter("reach IS NULL")
        .repartition("member")
        .groupBy("member")
        .agg(expr("sort_array(collect_list(struct(size, owner, busy))) AS sets"))
        .selectExpr(*[f"sets.{name} AS {name}_b" for name in _SIDE_COLUMNS])
        .selectExpr("arrays_zip(owner_b, size_b, busy_b) AS owners")
        .selectExpr(
            "owners", "posexplode(slice(owners, 1, size(owners) - 1)) AS (place, first)"
        )
        .selectExpr(
            *[f"first.{name}_b AS {name}_a" for name in _SIDE_COLUMNS],
            "slice(owners, place + 2, size(owners)) AS items",
        )
    )
    pair_counts = (
        explode_and_repartition(larger_owners, "owner_a", col("size_a"), meetings)
        .filter(col("size_a") >= needed)
        .groupBy(*_PAIR_COLUMNS, "share")
        .count()
    )
    return _to_candidates(
        pair_counts.filter(expr("count + least(busy_a, busy_b)") >= needed), "count"
    )


def _explode_subsets(
    frequent: DataFrame, keys: Sequence[str], min_size: int | str
) -> DataFrame:
    """Emit each light owner's ``subset`` rows of at least ``min_size`` members, with ``count``."""
    return (
        frequent.groupBy(*keys)
        .agg(sort_array(collect_list("member")).alias("members"))
        .withColumn(
            "mask", expr("explode(sequence(1, shiftleft(1, size(members)) - 1))")
        )
        .withColumn("count", bit_count("mask").cast("long"))
        .filter(f"count >= {min_size}")
        .selectExpr(
            *keys,
            "count",
            "filter(members, (one, at) -> getbit(mask, at) = 1) AS subset",
        )
    )


def _to_candidates(pairs: DataFrame, rare_overlap_sql: str = "0L") -> DataFrame:
    """Convert pairs to canonically ordered candidates, with rare member overlap defaulting to 0."""
    side_a, side_b = (
        struct(*[col(f"{name}_{side}").alias(name) for name in _SIDE_COLUMNS])
        for side in "ab"
    )
    return (
        pairs.filter("owner_a != owner_b")
        .withColumns({"a": least(side_a, side_b), "b": greatest(side_a, side_b)})
        .selectExpr("a.*", "b.*", rare_overlap_sql)
        .toDF(*_PAIR_COLUMNS, "quiet")
    )


def _subset_candidates(
    light_memberships: DataFrame, min_pair_overlap: str
) -> DataFrame:
    """Return exactly the pairs of light owners that qualify on frequent members alone.

    For each possible size of the smaller set, the larger owner probes with its subsets of the
    minimum overlap size for such a pair.
    """
    subsets = _explode_subsets(light_memberships, [*_SIDE_COLUMNS, "needed"], "needed")
    larger = subsets.selectExpr(
        "subset",
        "count",
        *_alias_side_columns("a"),
        "explode(sequence(needed, size)) AS size_b",
    ).filter(f"count = {min_pair_overlap}")
    smaller = subsets.selectExpr(
        "subset", "count", *_alias_side_columns("b"), "size AS size_a"
    )
    smaller = smaller.filter(f"count >= {min_pair_overlap}").drop("count", "size_a")
    return _to_candidates(
        spread_join(written(larger), written(smaller), ["subset", "size_b"])
    )


def _prefix_filter_candidates(frequent: DataFrame) -> DataFrame:
    """Return candidates involving a heavy owner that could share ``needed`` frequent members.

    Such a pair still shares a member after each side drops its ``needed - 1`` most frequent ones
    (the prefix filter of Chaudhuri et al., 2006), which keeps the hottest keys out of the join.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("owner").orderBy(desc("reach"))
    )
    cutoffs = (
        frequent.groupBy("owner", "needed", "reach")
        .count()
        .withColumn("at_least_as_wide", cumulative_count)
        .filter("at_least_as_wide >= needed")
        .groupBy("owner")
        .agg(F.max("reach").alias("widest_kept"))
    )
    prefixes = spread_join(frequent, cutoffs, ["owner"]).filter("reach <= widest_kept")
    return _heavy_owner_candidates(prefixes, "member")


def _lsh_candidates(
    memberships: DataFrame, min_jaccard: Fraction, miss_risk: float
) -> DataFrame:
    """Return candidates involving a heavy owner that collide in at least one MinHash band."""
    band_miss_prob = 1 - float(min_jaccard) ** LSH_BAND_ROWS
    num_bands = next(n for n in count(1) if band_miss_prob**n <= miss_risk)
    minhashes = [
        F.min(xxhash64(lit(row), "band", "hash")) for row in range(LSH_BAND_ROWS)
    ]
    # Co-locate each owner's members first, so the aggregation shuffles only their MinHash values.
    band_hashes = (
        memberships.select(*_SIDE_COLUMNS, "light", xxhash64("member").alias("hash"))
        .repartition("owner", expr(f"pmod(hash, ceil(size / {_MEMBERS_PER_TASK}))"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy(*_SIDE_COLUMNS, "light", "band")
        .agg(xxhash64(*minhashes).alias("minima"))
    )
    return _heavy_owner_candidates(band_hashes, "minima")


def _heavy_owner_candidates(owners: DataFrame, key: str) -> DataFrame:
    """Return candidates involving a heavy owner that share a value of ``key``."""
    owner_keys = written(owners.select(key, "light", *_SIDE_COLUMNS))
    heavy = owner_keys.filter("NOT light").selectExpr(key, *_alias_side_columns("b"))
    pairs = spread_join(
        owner_keys.selectExpr(key, "light", *_alias_side_columns("a")), heavy, [key]
    )
    return _to_candidates(pairs.filter("light OR owner_a < owner_b"))


def _top_candidates_by_frequent_members(
    memberships: DataFrame, k: int, min_common: int
) -> DataFrame:
    """Return each owner's top ``k`` candidates by frequent member overlap alone.

    Rare members only increase overlap, so no other match can reach the top ``k`` without one.
    Owners with the same frequent members are interchangeable here: one probes for the whole group,
    and only the ``k + 1`` with the smallest ids (the *leaders*) can win a tie. One of those may be
    the owner itself.
    """
    frequent = memberships.filter(f"reach IS NOT NULL AND busy >= {min_common}")
    leaders = written(
        top_k_per_group(frequent, ["signature", "member"], k + 1, ["owner"])
    )
    overlaps = _count_common_frequent_members(leaders).unionByName(
        _top_leaders_by_subset(leaders, k, min_common)
    )
    order = [desc("count"), "owner"]
    top_leaders = top_k_per_group(
        overlaps.filter(f"count >= {min_common}"), ["signature"], k + 1, order
    )
    owners = frequent.selectExpr("signature", *_alias_side_columns("a")).distinct()
    matches = written(top_leaders.selectExpr("signature", *_alias_side_columns("b")))
    return _to_candidates(spread_join(owners, matches, ["signature"], census=frequent))


def _top_leaders_by_subset(leaders: DataFrame, k: int, min_common: int) -> DataFrame:
    """Return each light signature's potential top matches among light leaders, with a ``count``.

    All owners of a subset overlap by at least its size, so only the first ``k + 1`` can qualify
    through it. The count is the size of the largest subset in which a leader is among those, which
    is exact for any top match.
    """
    subsets = written(
        _explode_subsets(
            leaders.filter("light"), ["signature", "rank", *_SIDE_COLUMNS], min_common
        )
    )
    top_owners = top_k_per_group(
        subsets.select("subset", *_SIDE_COLUMNS), ["subset"], k + 1, ["owner"]
    )
    probes = subsets.filter("rank = 1").select("signature", "subset", "count")
    matches = spread_join(probes, top_owners, ["subset"])
    return matches.groupBy("signature", *_SIDE_COLUMNS).agg(
        F.max("count").alias("count")
    )


def _count_common_frequent_members(leaders: DataFrame) -> DataFrame:
    """Count common frequent members, if two or more, per signature and leader, unless both light.

    The join skips a member that is the most frequent on both sides, such as a crawler. A qualifying
    pair must also match on another member, so the skipped one is added to the count afterwards.
    """
    most_frequent = leaders.groupBy("signature").agg(
        expr("max(struct(reach, member)).member AS widest")
    )
    tagged = spread_join(leaders, most_frequent, ["signature"])
    probes = tagged.filter("rank = 1").selectExpr(
        "member",
        "member = widest AS by_widest",
        "light AS by_light",
        "signature",
        "widest AS own",
    )
    flag_values = explode(lit([False, True]))
    targets = (
        tagged.withColumns({"by_widest": flag_values, "by_light": flag_values})
        .filter("NOT (by_widest AND member = widest) AND NOT (by_light AND light)")
        .select("member", "by_widest", "by_light", "widest", *_SIDE_COLUMNS)
    )
    return (
        spread_join(
            targets.repartition("owner"), probes, ["member", "by_widest", "by_light"]
        )
        .groupBy("signature", *_SIDE_COLUMNS)
        .agg(expr("count(*) + max(int(widest = own)) AS count"))
    )


def _count_common(
    proposals: DataFrame, memberships: DataFrame, needed: Column
) -> DataFrame:
    """Verify candidate pairs, keeping those with at least ``needed`` members in ``common``.

    The side with fewer frequent members probes the other side for each of them.
    """
    candidates = written(
        proposals.groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("quiet").alias("common"))
        .filter(expr("common + least(busy_a, busy_b)") >= needed)
    )
    frequent = memberships.filter("reach IS NOT NULL").select("owner", "member")
    pairs_to_verify = candidates.filter("busy_a > 0 AND busy_b > 0").selectExpr(
        *_PAIR_COLUMNS,
        "if(busy_a <= busy_b, owner_a, owner_b) AS owner",
        "if(busy_a <= busy_b, owner_b, owner_a) AS asked",
    )
    probes = written(spread_join(pairs_to_verify, frequent, ["owner"]))
    matches = spread_join(
        probes, frequent.toDF("asked", "member"), ["asked", "member"], "left_semi"
    )
    return (
        candidates.unionByName(matches.selectExpr(*_PAIR_COLUMNS, "1L AS common"))
        .groupBy("owner_a", "owner_b", "size_a", "size_b")
        .agg(F.sum("common").alias("common"))
        .filter(col("common") >= needed)
    )
