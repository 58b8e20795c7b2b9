"""Pipeline that turns raw documents into a shuffled training corpus of token ids.

Each stage takes the session, the previous stage's output, and the input table directory. Every stage processes
texts without truncation and returns an empty result for empty input. All stages except the last preserve the
input columns, whatever their names. The output token stream is deterministic for a given set of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crystal_screen.llm.decontamination import drop_contaminated
from crystal_screen.llm.mixing import mix_sources, compute_source_rates
from crystal_screen.llm.queries import (
    EOS_TOKEN_ID,
    read_table,
    get_tokenizer_path,
    train_toxicity_model,
)
from crystal_screen.llm.simhash import drop_near_duplicates
from crystal_screen.llm.token_store import write_tokens
from crystal_screen.llm.toxicity import drop_toxic
from crystal_screen.storage import materialize, new_temp_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table.

    A score equal to the threshold counts as toxic. Null text is scored as an empty string, nulls in other columns
    are ignored, and duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the lowest id in each cluster of linked fingerprints.

    Null and empty texts form one cluster, and exact duplicate rows are removed too. Null ids sort last,
    and ties on id are broken by a hash of the text.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the ``benchmark`` table.

    Null and empty texts never match. Rows sharing an id (including null) are all dropped if any is contaminated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    A null source is treated as its own source, and null and empty texts are included. Rows sharing an id are
    sampled the same number of times and ordered by a hash of the text.
    """
    return mix_sources(docs, compute_source_rates(docs), numbered=False)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in shuffled order and return per-document checksums read back from the output ``folder``.

    The stored order of the mixing output is reused, so there are no ties and no further shuffle. Duplicate rows
    are all written, null or empty text yields only the EOS token, and other columns are ignored.
    """
    output_dir = new_temp_path(spark, "tokens")
    token_store = write_tokens(
        docs, output_dir, get_tokenizer_path(), EOS_TOKEN_ID, order_by_id=False
    )
    return token_store.checksums().withColumn("folder", lit(output_dir))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
