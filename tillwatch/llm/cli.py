"""Prepare a text corpus, one step at a time.

Each command reads a Parquet table and writes a new one that the next command can use as input.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, lower, try_parse_url

from tillwatch.llm.embeddings import CosineSearch, cluster_embeddings
from tillwatch.llm.extraction import extract_main_text
from tillwatch.llm.jaccard import Similarity, drop_near_duplicates
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.mixing import draw_mixture, explode_copies, named_weights
from tillwatch.llm.packing import assemble_sequences, pack_documents
from tillwatch.llm.pii import find_personal_data
from tillwatch.llm.quality import QualityRules, assess_quality
from tillwatch.llm.sharding import interleave_shards, write_shards
from tillwatch.llm.substrings import remove_repeated_passages
from tillwatch.llm.text import word_count
from tillwatch.session import build_session


def extract(pages: DataFrame, args: Namespace) -> None:
    """Extract documents from web pages, using each page's host as the source."""
    extract_main_text(pages).select(
        col("page_id").alias("doc_id"),
        "text",
        lower(try_parse_url("url", lit("HOST"))).alias("source"),
        "url",
    ).write.parquet(args.output)


def clean(documents: DataFrame, args: Namespace) -> None:
    """Strip boilerplate lines; drop documents that are short, repetitive or lose too much text."""
    filtered_df = assess_quality(
        documents, QualityRules(min_words=args.min_words)
    ).filter("kept")
    _with_text(filtered_df, "clean_text").write.parquet(args.output)


def dedup(documents: DataFrame, args: Namespace) -> None:
    """Deduplicate documents, keeping one per near-duplicate cluster."""
    drop_near_duplicates(documents, Similarity(args.width, args.percent)).write.parquet(
        args.output
    )


def dedup_vectors(vectors: DataFrame, args: Namespace) -> None:
    """Deduplicate embeddings, keeping one per cluster of similar vectors."""
    search = CosineSearch(args.cosine, seed=args.seed)
    cluster_embeddings(vectors, search).filter("kept").write.parquet(args.output)


def cut_repeats(documents: DataFrame, args: Namespace) -> None:
    """Remove passages that are repeated in the corpus."""
    deduped_df = remove_repeated_passages(documents, args.passage_words)
    _with_text(deduped_df, "kept_text").write.parquet(args.output)


def mask(documents: DataFrame, args: Namespace) -> None:
    """Mask PII by replacing each match with the name of its type."""
    _with_text(find_personal_data(documents), "masked_text").write.parquet(args.output)


def licenses(documents: DataFrame, args: Namespace) -> None:
    """Annotate each document with the licenses it mentions."""
    scan_licenses(documents).write.parquet(args.output)


def mix(documents: DataFrame, args: Namespace) -> None:
    """Sample documents by source weight, writing one row per sampled copy."""
    weights = named_weights(dict(args.weight), args.other_weight)
    limits = {"budget": args.budget, "max_epochs": args.max_epochs}
    sampled_df = draw_mixture(
        documents, word_count("text"), weights, seed=args.seed, **limits
    )
    explode_copies(sampled_df).write.parquet(args.output)


def shard(rows: DataFrame, args: Namespace) -> None:
    """Write equal-sized shards that each preserve the overall data mixture."""
    write_shards(interleave_shards(rows, args.shards, seed=args.seed), args.output)


def pack(documents: DataFrame, args: Namespace) -> None:
    """Tokenize the documents and write padded training sequences."""
    chunks_df = pack_documents(
        documents, args.window, tokenizer=args.tokenizer, seed=args.seed
    )
    assemble_sequences(chunks_df, args.window).write.parquet(args.output)


def source_weight(setting: str) -> tuple[str, float]:
    """Parse a ``SOURCE=N`` argument such as ``books=2.5``."""
    source, weight = setting.rsplit("=", 1)
    return source, float(weight)


def _with_text(documents: DataFrame, column: str) -> DataFrame:
    """Replace ``text`` with ``column`` and recompute ``n_chars`` if present."""
    updated_df = documents.drop("text").withColumnRenamed(column, "text")
    if "n_chars" not in updated_df.columns:
        return updated_df
    return updated_df.withColumn("n_chars", length("text").cast("long"))


OPTIONS = {
    "--min-words": {
        "type": int,
        "default": QualityRules.min_words,
        "help": "of a kept document",
    },
    "--width": {"type": int, "default": Similarity.width, "help": "words in an n-gram"},
    "--percent": {
        "type": int,
        "default": Similarity.percent,
        "help": "Jaccard similarity to link",
    },
    "--cosine": {
        "type": float,
        "default": CosineSearch.threshold,
        "help": "similarity to link",
    },
    "--passage-words": {
        "type": int,
        "default": 35,
        "help": "length of the shortest repeat",
    },
    "--weight": {
        "type": source_weight,
        "action": "append",
        "required": True,
        "help": "SOURCE=N",
    },
    "--other-weight": {
        "type": float,
        "default": 1.0,
        "help": "weight of each source not named",
    },
    "--budget": {
        "type": float,
        "default": 1.5,
        "help": "words of the mix over those of the input",
    },
    "--max-epochs": {
        "type": float,
        "default": 2.0,
        "help": "how often a source may be repeated",
    },
    "--shards": {"type": int, "required": True, "help": "number of shards"},
    "--window": {"type": int, "default": 1024, "help": "tokens in a sequence"},
    "--tokenizer": {
        "help": "a tokenizers JSON file; by default the one in TOKENIZER_DIR"
    },
    "--seed": {"type": int, "default": 0, "help": "of the random choices"},
}

COMMANDS = {
    "extract": (extract,),
    "clean": (clean, "--min-words"),
    "dedup": (dedup, "--width", "--percent"),
    "dedup-vectors": (dedup_vectors, "--cosine", "--seed"),
    "cut-repeats": (cut_repeats, "--passage-words"),
    "mask": (mask,),
    "licenses": (licenses,),
    "mix": (mix, "--weight", "--other-weight", "--budget", "--max-epochs", "--seed"),
    "shard": (shard, "--shards", "--seed"),
    "pack": (pack, "--window", "--tokenizer", "--seed"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An invalid argument prints an error and exits with status 2."""
    parser = ArgumentParser(prog="python -m tillwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="folder that does not exist yet")
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])

    args = parser.parse_args(argv)
    try:
        args.function(build_session().read.parquet(args.input), args)
    except ValueError as exc:
        parser.error(str(exc))
