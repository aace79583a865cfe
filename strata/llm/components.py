"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import BROADCAST_ROWS, in_few_tasks
from strata.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as ``(id, component)``.

    ``links`` has two id columns of one type; direction, repeats and self-links don't matter, and links with a
    null end are ignored. Ids without a link to another id are absent from the result.

    Every pass points the neighbours of an id to the smallest of them, first upwards and then downwards, until
    each id has one link and that leads to the root of its component. The number of passes grows with the
    logarithm of the longest chain, and no pass gathers the neighbours of an id in one place. The smallest
    neighbours are broadcast while the counted links are few, so that only aggregations shuffle, and few links stay in few partitions.
    """
    a, b = links.columns
    linked = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    stars = cut_lineage(linked.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).distinct())
    state = (in_few_tasks(stars, 0).count(), None)
    while True:
        stars = in_few_tasks(stars, state[0])
        near = F.broadcast if 2 * state[0] <= BROADCAST_ROWS else (lambda table: table)
        both = stars.union(stars.select("to", "id"))
        lowest = in_few_tasks(both.groupBy("id").agg(F.min("to").alias("low")), state[0]).select("id", F.least("id", "low").alias("low"))
        # Roots keep the links of the ids below them, so that no id is lost between the two halves.
        upward = both.where("to > id").join(near(lowest), "id").select(F.col("to").alias("id"), F.col("low").alias("to"))
        lowest = in_few_tasks(upward.groupBy("id").agg(F.min("to").alias("low")), state[0])
        downward = upward.join(near(lowest), "id").where(F.col("to") != F.col("low")).select(
            F.col("to").alias("id"), F.col("low").alias("to"))
        stars = cut_lineage(in_few_tasks(lowest.select("id", F.col("low").alias("to")).union(downward).distinct(), state[0]))
        found = stars.agg(F.count("*"), F.expr("sum(cast(xxhash64(id, to) as decimal(38, 0)))")).first()
        if tuple(found) == state:
            return stars.select("id", F.col("to").alias("component"))
        state = tuple(found)
