"""Drop boilerplate lines: lines whose template recurs across unrelated documents.

Lines are parsed as log messages are: a tree of fixed depth sorts them by
their number of tokens and their leading tokens, and in a leaf the positions
where tokens vary become variable fields. What is left of a line is its
template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.common import load, own_name, small_side, stored, text_key

# Leading tokens that lead to a leaf.
DEPTH = 3
FIELD = "<*>"
# Last tokens by which a line is known again if its beginning was changed.
ENDING = 5
# The part of its words that a text must have for itself to count as a document of its own.
OWN_SHARE = 0.2


def tokens(line: Column) -> Column:
    """What lies between the spaces of a line; anything with a digit is a variable field from the start."""
    return F.transform(F.split(F.trim(line), " "), lambda t: F.when(t.rlike("[0-9]"), FIELD).otherwise(t))


def parsed(line: Column) -> Column:
    """Leaf, ending and exact form of a line, as hashes, and its number of words; null for a blank line.

    A line of fewer tokens than the tree is deep has a leaf from those it has.
    """
    blank = ~line.rlike(r"\S")
    line = F.trim(line)
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    general = lambda part: F.regexp_replace(part, "[^ ]*[0-9][^ ]*", FIELD)
    leaf = F.xxhash64(spaces, general(F.substring_index(line, " ", DEPTH)))
    ending = F.xxhash64(general(F.substring_index(line, " ", -ENDING)))
    return F.when(~blank, F.struct(leaf.alias("leaf"), ending.alias("ending"), F.xxhash64(line).alias("form"), (spaces + 1).alias("words")))


def texts_with(lines: DataFrame, name: str) -> DataFrame:
    """``name, <name>_texts``: the number of different texts with each leaf or ending that more than one has."""
    count = f"{name}_texts"
    return stored(lines.groupBy(name, "a", "b").agg(F.lit(1).alias("n")).groupBy(name).agg(F.count("n").alias(count)).filter(F.col(count) > 1), f"line_{count}")


def text_weights(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """``a, b, weight``: one over the number of texts that are like a text in all but its own share of words.

    A line is as common as its leaf or its ending, whichever more texts have, so
    one changed word does not make it rare. The rarest lines with that share of
    the words tell how many texts are alike; lines shared by unrelated documents
    have no say next to them, and all copies of a text weigh about one together.
    """
    common = F.greatest(F.coalesce("leaf_texts", F.lit(1)), F.coalesce("ending_texts", F.lit(1)))
    return (lines.select("a", "b", "leaf", "ending", "words").join(small_side(leaves), "leaf", "left")
            .join(small_side(texts_with(lines, "ending")), "ending", "left")
            .groupBy("a", "b").agg((1 / F.percentile(common, OWN_SHARE, F.col("words"))).alias("weight")))


def recurring_lines(docs: DataFrame, documents: int = 5, constant: float = 0.7) -> DataFrame:
    """``a, b, numbers``: texts (by their 128-bit key) with the numbers of their boilerplate lines, from 0.

    A template is boilerplate if at least ``documents`` documents that otherwise
    differ hold it and ``constant`` of its tokens are no variable fields. Copies
    of one document share all their lines, and removing those would destroy it.
    So equal texts count once and similar ones by their weight, however many
    there are.
    """
    texts = docs.select(text_key(F.col("text")).alias("key"), F.split("text", "\n").alias("lines"))
    lines = stored(
        texts.select("key.a", "key.b", F.posexplode(F.transform("lines", parsed)).alias("number", "line"))
        .filter("line IS NOT NULL").select("a", "b", "number", "line.*"), "line_forms")
    common = texts_with(lines, "leaf")
    weights = stored(text_weights(lines, common), "line_text_weights")

    leaves = small_side(stored(common.filter(F.col("leaf_texts") >= documents).select("leaf"), "line_leaves"))
    forms = stored(lines.join(leaves, "leaf").select("leaf", "form", "a", "b").distinct(), "line_texts")

    # The words of each distinct form, to see which positions of its leaf vary.
    wanted = small_side(stored(forms.groupBy("leaf", "form").agg(F.count("*").alias("uses")), "line_candidates"))
    words = (docs.select(F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
             .select(parsed(F.col("line")).alias("p"), "line").select("p.leaf", "p.form", "line")
             .join(wanted, ["leaf", "form"]).groupBy("leaf", "form", "uses").agg(F.min("line").alias("line"))
             .select("leaf", "form", "uses", F.posexplode(tokens(F.col("line"))).alias("at", "token"))
             .select("leaf", "form", "uses", F.xxhash64("at", "token").alias("word"), (F.col("token") == FIELD).alias("field")))
    words = stored(words, "line_words")
    fixed = stored(words.filter("NOT field").groupBy("leaf", "word").agg(F.sum("uses").alias("n")).filter(F.col("n") >= documents)
                   .select("leaf", "word", F.lit(1).alias("fixed")), "line_constants")
    templates = (words.join(fixed, ["leaf", "word"], "left").groupBy("leaf", "form")
                 .agg(F.bit_xor(F.when(F.col("fixed") == 1, F.col("word"))).alias("template"), (F.count("fixed") / F.count("*")).alias("share"))
                 .filter(F.col("share") >= constant).select("leaf", "form", "template"))
    templates = stored(templates, "line_templates")

    spread = forms.join(templates, ["leaf", "form"]).select("leaf", "template", "a", "b").distinct().join(weights, ["a", "b"])
    boilerplate = spread.groupBy("leaf", "template").agg(F.round(F.sum("weight"), 6).alias("differing")).filter(F.col("differing") >= documents)
    dropped = small_side(stored(templates.join(boilerplate, ["leaf", "template"]).select("leaf", "form"), "line_boilerplate"))
    return lines.join(dropped, ["leaf", "form"]).groupBy("a", "b").agg(F.collect_set("number").alias("numbers"))


def drop_recurring_lines(docs: DataFrame, documents: int = 5) -> tuple[DataFrame, str]:
    """All rows and columns of ``docs`` without the boilerplate lines in ``text``, and the name of an added column with their number.

    ``n_chars``, if there is such a column, follows the new text. A text that
    is null or empty stays as it is; one of boilerplate only becomes empty.
    """
    found = stored(recurring_lines(docs.select("text"), documents), "line_numbers")
    key, numbers, count = own_name(docs, "text_key"), own_name(docs, "line_numbers"), own_name(docs, "lines_dropped")
    joined = docs.withColumn(key, text_key(F.col("text"))).join(
        found.select(F.struct("a", "b").alias(key), F.col("numbers").alias(numbers)), key, "left")
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line, n: ~F.array_contains(numbers, n)), "\n")
    text = F.when(F.col(numbers).isNull(), F.col("text")).otherwise(rest)
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return joined.select(*(changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns),
                         F.coalesce(F.size(numbers), F.lit(0)).alias(count)), count


def run_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its boilerplate lines."""
    docs, _ = drop_recurring_lines(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs
