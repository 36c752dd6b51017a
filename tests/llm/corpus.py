"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

SYLLABLES = "ka lo mi ne ru sa ti vo zu ña é ber stro quin dal fex".split()
FUNCTION_WORDS = "the of and to in a".split()
DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_prose(seed, n_words):
    """Generate synthetic sentences in which about a third of the words are function words."""
    rng = random.Random(seed)

    def generate_word():
        word = (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        return word + rng.choices(["", ",", "."], [16, 1, 2])[0]

    return " ".join(generate_word() for _ in range(n_words))


def make_df(spark, rows, schema=DOCUMENT_SCHEMA, clashing=()):
    """Create a three-partition DataFrame, adding a dummy column per name in `clashing` to test name collisions."""
    rows = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    return rows.selectExpr("*", *(f"'clash' AS `{name}`" for name in clashing))


def connected_components(nodes, is_linked):
    """Map each node to its connected component, computed by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left in nodes:
        for right in nodes:
            if components[left] is not components[right] and is_linked(left, right):
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components
