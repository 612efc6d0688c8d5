"""Helpers for generating small synthetic test corpora."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ke mi lo nu ra te vi zo gu pé hä".split()
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score verdict toxic spans tokens digest size node component_id found value rate weight "
    "document identity copies start text_hash checksum place content payload parts stretch row"
).split()


def generate_words(rng: Random, count: int) -> list[str]:
    """Generate random words from a synthetic vocabulary of about twenty thousand."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(3, 4))) for _ in range(count)]


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate synthetic text with an article before every fourth word."""
    indexed_words = enumerate(generate_words(rng, num_words))
    return " ".join(
        word if index % 4 else f"the {word}" for index, word in indexed_words
    )


def mutate_text(rng: Random, text: str, num_edits: int) -> str:
    """Apply random edits, each deleting a word or replacing it with one or two new words."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_words(rng, rng.choice([0, 1, 1, 2]))
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which must not affect any operator."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def create_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a partitioned DataFrame of document IDs and texts, plus conflicting columns."""
    rdd = spark.sparkContext.parallelize(rows, partitions)
    return add_conflicting_columns(
        spark.createDataFrame(rdd, "doc_id long, text string")
    )


def cluster_by_brute_force(
    ids: list, sets: list[set], threshold_pct: int
) -> list[tuple]:
    """Cluster by all-pairs Jaccard; return (ID, set size, min ID in component, degree) per row."""
    neighbors = [
        [
            j
            for j, b in enumerate(sets)
            if j != i and a and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]
    component_ids = {}
    for root in range(len(sets)):
        if root not in component_ids:
            component, frontier = {root}, {root}
            while frontier := {j for i in frontier for j in neighbors[i]} - component:
                component |= frontier
            non_null_ids = [ids[i] for i in component if ids[i] is not None]
            component_ids |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [
        (ids[k], len(sets[k]), component_ids[k], len(neighbors[k]))
        for k in range(len(sets))
    ]
