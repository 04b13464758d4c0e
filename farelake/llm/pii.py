"""PII pseudonymisation using only built-in Spark functions.

Mentions are deduplicated into entities, and each entity gets a surrogate derived from a keyed hash. A candidate that
collides with a real entity in the corpus, or with another entity's surrogate, is regenerated. The mapping is therefore
consistent across the corpus: an entity has one surrogate however it is formatted, and distinct entities stay distinct.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm import surrogates
from farelake.llm.corpus import document_key, select_texts, join_findings
from farelake.llm.entities import ALL_GIVEN_NAMES, classify_mention, mention_pattern
from farelake.operators.joins import skew_join, broadcast_if_small
from farelake.session import Scratch, materialize

_ENTITY = ["kind", "value"]
_PROPOSAL = ["kind", "surrogate"]


def pseudonymise(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Return `doc_id`, the pseudonymised `text` and the ordered `replacements` (`kind`, `surrogate`) for each row.

    Replaces names; street, email and IP addresses; phone, card, bank account and national id numbers; and secrets.
    Check digits remain valid. A given name maps to another real given name of the same gender and script; no other
    surrogate matches a real entity in the corpus. Anyone with `key` can test guesses at the original values, and the
    key appears in query plans, so treat Spark logs as equally sensitive. The intermediate table of original values is
    deleted before this function returns.

    Null, empty and PII-free texts are unchanged, and long texts are scanned in full. Duplicate rows get identical
    results, ids may be null, other columns are ignored, and empty input yields empty output.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    with Scratch(docs.sparkSession) as scratch:
        mentions = scratch.store(_extract_mentions(docs))
        surrogate_mapping = _assign_surrogates(
            mentions.select(*_ENTITY).distinct(),
            key.encode() if isinstance(key, str) else key,
            scratch,
        )
        formatted_surrogate = surrogates.match_format(
            F.col("kind"), F.col("body"), F.col("surrogate")
        ).alias("surrogate")
        mentions_by_doc = skew_join(mentions, surrogate_mapping, _ENTITY).groupBy(
            "document"
        )
        sorted_replacements = F.sort_array(
            F.collect_set(F.struct("place", "kind", "lead", formatted_surrogate))
        )
        replacements_df = materialize(
            mentions_by_doc.agg(sorted_replacements.alias("found"))
        )

    text = F.col("row.text")
    replacements = F.coalesce(
        "found", F.array().cast(replacements_df.schema["found"].dataType)
    )
    segments = F.split(text, mention_pattern(text))
    output_segments = F.zip_with(
        segments,
        "found",
        lambda segment, replacement: F.concat_ws(
            "", segment, replacement["lead"], replacement["surrogate"]
        ),
    )
    return join_findings(docs, replacements_df).select(
        "document.doc_id",
        F.when(F.col("found").isNull(), text)
        .otherwise(F.array_join(output_segments, ""))
        .alias("text"),
        F.transform(
            replacements, lambda replacement: replacement.dropFields("place", "lead")
        ).alias("replacements"),
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per PII mention: `document`, index (`place`), `kind`, `lead`, `body` and canonical `value`."""
    matches = F.regexp_extract_all("text", mention_pattern(F.col("text")), 0)
    return (
        select_texts(docs)
        .select(document_key().alias("document"), "text")
        .select("document", F.posexplode(matches).alias("place", "mention"))
        .select("*", F.inline(F.array(classify_mention(F.col("mention")))))
        .withColumn("body", F.substr("mention", F.length("lead") + 1))
        .withColumn("value", surrogates.canonical_value(F.col("kind"), F.col("body")))
        .drop("mention")
    )


def _assign_surrogates(entities: DataFrame, key: bytes, scratch: Scratch) -> DataFrame:
    """Assign each entity a unique `surrogate`. Ties for an unused one go to the smallest value, and the rest retry."""
    kind = F.col("kind")
    value = F.col("value")
    attempt = F.col("attempt")
    seed = surrogates.keyed_seed(key, kind, value, attempt)
    candidate = surrogates.propose_surrogate(key, kind, value, attempt, F.col("seed"))

    def generate_candidates(pending_df: DataFrame) -> DataFrame:
        return scratch.store(
            pending_df.withColumn("seed", seed)
            .withColumn("surrogate", candidate)
            .drop("seed")
        )

    pending_df = generate_candidates(entities.withColumn("attempt", F.lit(1)))
    originals_df = pending_df.filter(kind != "given_name").select(
        "kind", value.alias("surrogate")
    )
    collides_with_given_name = (kind == "family_name") & F.col("surrogate").isin(
        ALL_GIVEN_NAMES
    )
    assigned_dfs = [pending_df.select(*_PROPOSAL, "value").limit(0)]
    while not pending_df.isEmpty():
        reserved_df = reduce(
            DataFrame.union,
            (df.select(*_PROPOSAL) for df in assigned_dfs),
            originals_df,
        )
        collisions_df = reserved_df.join(
            broadcast_if_small(pending_df), _PROPOSAL, "left_semi"
        )
        available_df = pending_df.filter(~collides_with_given_name).join(
            collisions_df, _PROPOSAL, "left_anti"
        )
        assigned_dfs.append(
            scratch.store(
                available_df.groupBy(*_PROPOSAL).agg(F.min("value").alias("value"))
            )
        )
        pending_df = generate_candidates(
            pending_df.join(assigned_dfs[-1], _ENTITY, "left_anti").withColumn(
                "attempt", attempt + 1
            )
        )
    return reduce(DataFrame.union, assigned_dfs)
