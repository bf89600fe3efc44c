"""Exact prefix filtering to split large groups of sets that are similar but mostly below the similarity threshold.

Pages generated from the same template share buckets regardless of the sketch, and differ only in their rare elements.
With elements sorted by ascending frequency, the overlap of two sets is bounded by the number of elements remaining in
either set from their first shared element onward. See Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from forecourt.llm.group_links import assign_component_groups
from forecourt.llm.tasks import materialize_and_cleanup
from forecourt.operators.keyed import join_dimension


def regroup_by_rare_elements(sets: DataFrame, percent: int) -> DataFrame:
    """Assign candidate sets a new ``group``, keyed by ``row``. Omitted sets can't match any set with another label.

    ``sets`` has a unique ``row``, a ``label`` and distinct ``elements``. Two sets with different labels and a
    Jaccard similarity of at least ``percent`` always get the same group.
    """
    entries = sets.selectExpr(
        "row", "label", "bigint(size(elements)) AS size", "explode(elements) AS element"
    )
    shared_elements = materialize_and_cleanup(
        entries.groupBy("element").count().filter("count > 1")
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("row").orderBy(desc("count"), "element"))
        .cast("long")
    )
    prefixes = (
        join_dimension(entries, shared_elements, "element")
        .withColumn("rest", suffix_length)
        .filter(f"100 * rest >= {percent} * size")
    )

    # Two sets match if (100 + percent) * overlap >= percent * (size + other size).
    scaled_size = percent * col("size")
    prefixes = materialize_and_cleanup(
        prefixes.withColumns(
            {"need": scaled_size, "room": (100 + percent) * col("rest") - scaled_size}
        )
    )
    element_bounds = prefixes.groupBy("element").agg(
        F.min("need").alias("least_need"), F.max("room").alias("most_room")
    )
    candidates = materialize_and_cleanup(
        join_dimension(
            prefixes, materialize_and_cleanup(element_bounds), "element"
        ).filter("room >= least_need AND need <= most_room")
    )

    has_multiple_labels = F.min("label") < F.max("label")
    representatives = (
        candidates.groupBy("element")
        .agg(F.min("row").alias("b"), has_multiple_labels.alias("is_mixed"))
        .filter("is_mixed")
    )
    return assign_component_groups(
        join_dimension(
            candidates, materialize_and_cleanup(representatives), "element"
        ).withColumnRenamed("row", "a"),
        "row",
    )
