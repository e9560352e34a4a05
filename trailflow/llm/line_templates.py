"""Line deduplication by templates, as for logs.

Lines such as licence notes and page footers recur in many documents with other names and numbers.
A tree of fixed depth parses them: the first level is the number of tokens, the next ones are the
leading tokens, with tokens that hold digits taken as variable. In a leaf, a line joins the
template it agrees with in most places, and the places where they differ become variable. Lines
whose template occurs in many different texts are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.runtime import broadcast_if_small, cut_lineage, ship_package

#: Leading tokens that the tree follows.
LEADING = 2
#: In lines of at most so many tokens only the digits are variable, not the tokens that hold them.
#: Else unrelated lines, such as sentences in a script without spaces, would have the same template.
SHORT = 2
#: Share of a template's places that must hold the same word in a line. Variable places don't count:
#: a template that has many would else take in every line of its length.
AGREEMENT = 0.7
#: A template recurs if it occurs in so many different texts.
RECURRING = 10
VARIABLE = "<*>"


def masked_tokens(line: Column) -> Column:
    """The tokens of a line; those that hold a digit are variable, in short lines only the digits."""
    tokens = F.array_remove(F.split(line, r"\s+"), "")
    masked = F.transform(tokens, lambda t: F.when(t.rlike("[0-9]"), VARIABLE).otherwise(t))
    digits = F.transform(tokens, lambda t: F.regexp_replace(t, "[0-9]+", VARIABLE))
    masked = F.when(F.size(tokens) <= SHORT, digits).otherwise(masked)
    return F.when(line.rlike("[0-9]"), masked).otherwise(tokens)


def templates(lines: DataFrame) -> DataFrame:
    """``line``, ``template_id`` and ``template`` of distinct lines ``leaf, line, tokens, n``.

    Lines of a leaf come one after another, the most frequent first, and only the templates found
    so far are held. They are told apart by their first line.
    """

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaf, first, places = None, [], np.zeros((0, 0), object)
        for frame in frames:
            found = []
            for row in frame.itertuples(index=False):
                tokens = np.array(list(row.tokens), object)
                if row.leaf != leaf or places.shape[1] != len(tokens):
                    leaf, first, places = row.leaf, [], np.zeros((0, len(tokens)), object)
                agree = ((places == tokens) & (places != VARIABLE)).mean(axis=1)
                best = int(agree.argmax()) if len(first) else -1
                if best >= 0 and agree[best] >= AGREEMENT:
                    places[best][places[best] != tokens] = VARIABLE
                else:
                    best = len(first)
                    first.append(row.line)
                    places = np.vstack([places, tokens[None]])
                found.append((row.line, first[best], " ".join(places[best])))
            yield pd.DataFrame(found, columns=["line", "template_id", "template"])

    return (
        lines.repartition("leaf")
        .sortWithinPartitions("leaf", F.desc("n"), "line")
        .mapInPandas(parse, "line bigint, template_id bigint, template string")
    )


def recurring_lines(
    docs: DataFrame,
    recurring: int = RECURRING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The lines to drop: the id, ``line_number`` from 0, ``template`` and ``n_texts``.

    ``n_texts`` counts the different texts in which lines of the template occur; copies of one
    text count once. Rows with a null id or text have no lines.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).where(
        "id is not null and text is not null"
    )
    split = texts.select(
        "id", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("at", "l")
    ).select("id", "copy", "at", masked_tokens(F.col("l")).alias("tokens"))
    split = split.where(F.size("tokens") > 0)
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING)).alias("leaf")
    keyed = split.select("id", "copy", "at", leaf, F.xxhash64("tokens").alias("line"))
    keyed = cut_lineage(keyed, "line-keys")
    counts = keyed.select("copy", "leaf", "line").distinct().groupBy("leaf", "line").count()
    counts = cut_lineage(counts.withColumnRenamed("count", "n"), "line-counts")
    # No template of a leaf can recur more often than all of its lines together.
    leaves = counts.groupBy("leaf").agg(F.sum("n").alias("all")).where(F.col("all") >= recurring)
    wanted = cut_lineage(counts.join(leaves.select("leaf"), "leaf"), "wanted-lines")
    spelled = (
        split.select("tokens", F.xxhash64("tokens").alias("line"))
        .join(broadcast_if_small(wanted), "line")
        .groupBy("line", "leaf", "n")
        .agg(F.any_value("tokens").alias("tokens"))
    )
    parsed = cut_lineage(templates(spelled), "line-templates")
    placed = keyed.join(broadcast_if_small(parsed.select("line", "template_id")), "line")
    often = (
        placed.select("copy", "template_id")
        .distinct()
        .groupBy("template_id")
        .agg(F.count(F.lit(1)).alias("n_texts"))
        .where(F.col("n_texts") >= recurring)
    )
    named = parsed.groupBy("template_id").agg(
        F.max_by("template", F.size(F.split("template", VARIABLE, -1))).alias("template")
    )
    often = cut_lineage(often.join(named, "template_id"), "recurring-templates")
    return placed.join(broadcast_if_small(often), "template_id").select(
        F.col("id").alias(id_column), F.col("at").alias("line_number"), "template", "n_texts"
    )


def drop_recurring_lines(
    docs: DataFrame,
    recurring: int = RECURRING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The id, ``n_dropped`` and the remaining ``text`` of every document.

    Texts without recurring lines stay as they are, null ones too. Rows that repeat an id each
    lose the lines found under it.
    """
    dropped = cut_lineage(recurring_lines(docs, recurring, id_column, text_column), "dropped")
    numbers = dropped.groupBy(F.col(id_column).alias("id")).agg(
        F.collect_set("line_number").alias("numbers")
    )
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    lines = F.split("text", "\n")
    numbered = F.transform(lines, lambda line, at: F.struct(line.alias("line"), at.alias("at")))
    left = F.filter(numbered, lambda x: ~F.array_contains("numbers", x["at"]))
    rest = F.array_join(F.transform(left, lambda x: x["line"]), "\n")
    return rows.join(broadcast_if_small(numbers), "id", "left").select(
        F.col("id").alias(id_column),
        F.coalesce(F.size("numbers"), F.lit(0)).alias("n_dropped"),
        F.when(F.col("numbers").isNull(), F.col("text")).otherwise(rest).alias("text"),
    )
