"""Dropping lines that recur across documents, found with a log-template tree.

Lines are filed in a tree of fixed depth: by their number of words, then by their
first words. Words with digits are variable fields from the start. A line that enough
documents repeat is a template, and so are its changed copies in the same leaf. The
lines left over vote: each position keeps its most common word if half of them have
it, and the others are variable too. Templates found in many documents are boilerplate.

Only fixed words speak for a template, and not the first ones, which all lines of a
leaf share. So rows of numbers never recur, and headings with the same opening don't
either. A line with few fixed words must be repeated to the letter.

Whole lines are compared: a passage inside longer lines, or broken differently over
lines, isn't found.

Copies of a text don't make its lines recur. Each text has a sketch, by which it is
told whether it is much like the first document with a template. That one and those
like it keep the line, all others lose it, whatever share of their text it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import release_memory
from tripflow.llm.staging import MAX_BROADCAST_IDS, Staging, broadcast_ids

LEADING_WORDS = 3
MIN_DOCUMENTS = 5
# A line of so many words is no coincidence: two documents are enough.
LONG_LINE_WORDS = 50
MIN_MATCH = 0.7
# Fixed words needed before variable ones may differ, and alike after the first ones.
MIN_FIXED = 4
MIN_ALIKE = 3
VARIABLE = b"<*>"

SHINGLE_WORDS = 5
SKETCH_BITS = 256
SKETCH = [f"sketch_{i}" for i in range(SKETCH_BITS // 64)]
# Between the 32 bits expected at a similarity of 0.75 and the 64 expected at 0.5.
MAX_DIFFERING_BITS = 48
BIN_STARTS = np.arange(SKETCH_BITS, dtype=np.uint64) << np.uint64(56)
PRIME = np.uint64(0x9E3779B97F4A7C15)


def text_sketch(words: np.ndarray) -> tuple[int, np.ndarray]:
    """A number that copies mostly share, and a bit for the least shingle hash of each bin.

    Of two texts, about as many least hashes are equal as their shingles overlap, and
    half of the other bits agree by chance. Empty bins take the next bin's hash. The
    number stands for two of the least hashes, as unlike texts with a common line may
    share one.
    """
    hashes = np.zeros(max(1, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        hashes = (hashes + words[i : i + len(hashes)]) * PRIME
        hashes ^= hashes >> np.uint64(32)
    hashes.sort()
    least = hashes[np.searchsorted(hashes, BIN_STARTS) % len(hashes)]
    bits = ((least ^ BIN_STARTS) * PRIME) >> np.uint64(63)
    both = least[:1] * PRIME ^ least[SKETCH_BITS // 2]
    return int(both.view(np.int64)[0]), np.packbits(bits.astype(np.uint8)).view(np.int64)


def parsed_lines(docs: DataFrame) -> DataFrame:
    """One row per different line of a document that has a fixed word.

    ``row_key``, ``doc_id``, ``line_nos`` (where it stands), ``leaf``, ``variant`` (a hash
    of the line), ``n_words``, ``words`` (a short hash of each, 0 for variable ones),
    ``new_in_doc`` (first line of its leaf there), and the text's sketch.
    """
    digit = regex.compile(rb"[0-9]").search
    digest = xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                owner, numbers, leaves, variants, new, sizes, short = [], [], [], [], [], [], []
                copies, sketches = [], []
                for row, text in enumerate(part.column(2).to_pylist()):
                    seen, filed, whole = {}, set(), []
                    for number, line in enumerate(text.encode().split(b"\n")):
                        words = line.split()
                        if not words:
                            continue
                        hashes = list(map(digest, words))
                        whole += hashes
                        if digit(line):
                            fixed = [not digit(word) for word in words]
                            hashes = [h if keep else 0 for h, keep in zip(hashes, fixed)]
                            if not any(fixed):
                                continue
                            if sum(fixed) >= MIN_FIXED:
                                words = [word if keep else VARIABLE for word, keep in zip(words, fixed)]
                        variant = digest(b" ".join(words))
                        if variant in seen:
                            numbers[seen[variant]].append(number)
                            continue
                        seen[variant] = len(numbers)
                        leaf = hash((len(words), *hashes[:LEADING_WORDS]))
                        owner.append(row)
                        numbers.append([number])
                        leaves.append(leaf)
                        variants.append(variant)
                        new.append(leaf not in filed)
                        filed.add(leaf)
                        sizes.append(len(words))
                        short += hashes
                    if seen:
                        number, bits = text_sketch(np.array(whole, np.uint64))
                        copies += [number] * len(seen)
                        sketches += [bits] * len(seen)
                values = np.array(short, np.uint64)
                values = np.where(values == 0, 0, values % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                bits = np.array(sketches, np.int64).reshape(-1, len(SKETCH))
                rows = pa.array(owner, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(rows), part.column(1).take(rows),
                        pa.array(numbers, pa.list_(pa.int32())), pa.array(leaves, pa.int64()),
                        pa.array(np.array(variants, np.uint64).view(np.int64)), pa.array(sizes, pa.int32()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int16))),
                        pa.array(new, pa.bool_()), pa.array(copies, pa.int64()),
                        *(pa.array(np.ascontiguousarray(column)) for column in bits.T),
                    ],
                    names,
                )
        release_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"row_key bigint, doc_id {kind}, line_nos array<int>, leaf bigint, variant bigint, n_words int, "
        f"words array<smallint>, new_in_doc boolean, copies bigint, {', '.join(f'{c} bigint' for c in SKETCH)}"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("row_key", "doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def _enough(documents: str = "documents") -> F.Column:
    long_line = (F.col("n_words") >= LONG_LINE_WORDS) & (F.col(documents) >= 2)
    return (F.col(documents) >= MIN_DOCUMENTS) | long_line


def _busy_leaves(lines: DataFrame) -> DataFrame:
    """Leaves with lines of enough documents."""
    counted = lines.groupBy("leaf").agg(
        F.sum(F.col("new_in_doc").cast("int")).alias("documents"), F.max("n_words").alias("n_words")
    )
    return counted.where(_enough()).select("leaf")


def _alike(template: str) -> F.Column:
    """How many of a line's fixed words, after the first ones, are the template's."""
    same = F.zip_with("words", template, lambda word, common: (word == common) & (word != 0))
    return F.size(F.filter(same, lambda hit, i: hit & (i >= LEADING_WORDS)))


def _fits(template: str) -> F.Column:
    fixed = F.size(F.filter("words", lambda word, i: (word != 0) & (i >= LEADING_WORDS)))
    return (_alike(template) >= MIN_ALIKE) & (_alike(template) >= MIN_MATCH * fixed)


def _parts() -> F.Column:
    """Hashes of a line's parts after its first words.

    There is one part more than words that may differ, so two lines of a leaf that
    are alike enough have a part in common.
    """
    size = F.size("words")
    parts = size - F.ceil(MIN_MATCH * size) + 1
    free = size - LEADING_WORDS

    def part(number: F.Column) -> F.Column:
        start, end = F.floor(number * free / parts), F.floor((number + 1) * free / parts)
        return F.xxhash64(number, F.slice("words", (start + LEADING_WORDS + 1).cast("int"), (end - start).cast("int")))

    return F.transform(F.sequence(F.lit(0).cast("bigint"), parts - 1), part)


def _repeated_lines(lines: DataFrame, staging: Staging) -> DataFrame:
    """``variant`` and ``template`` of the lines that are, or are like, one that
    enough documents repeat; a template is named by its own variant.
    """
    variants = staging.table(
        lines.groupBy("leaf", "variant").agg(
            F.first("words").alias("words"), F.count("*").alias("documents"), F.first("n_words").alias("n_words")
        ),
        "variants",
    )
    repeated = variants.where(_enough())
    mixed = variants.groupBy("leaf").agg(F.bool_or(_enough()).alias("any"), F.bool_and(_enough()).alias("all"))
    mixed = broadcast_ids(staging.table(mixed.where("any AND NOT all").select("leaf"), "mixed-leaves"))
    longer = F.size("words") >= LEADING_WORDS + MIN_ALIKE
    parts = variants.where(~_enough() & longer).join(mixed, "leaf", "left_semi").select(
        "leaf", "variant", "words", F.explode(_parts()).alias("part")
    )
    templates = repeated.where(longer).join(mixed, "leaf", "left_semi").select(
        "leaf", F.col("variant").alias("template"), F.col("words").alias("template_words"),
        F.explode(_parts()).alias("part"),
    )
    near = parts.join(templates, ["leaf", "part"]).where(_fits("template_words")).groupBy("variant").agg(
        F.max(F.struct(_alike("template_words").alias("same"), "template")).alias("best")
    )
    return repeated.select("variant", F.col("variant").alias("template")).union(
        near.select("variant", "best.template")
    )


def _voted_templates(lines: DataFrame, staging: Staging) -> DataFrame:
    """``leaf`` and ``template``: the common word of each position, NULL if variable.

    Most leaves hold one line only, again and again: that line is the template.
    """
    variants = staging.table(
        lines.groupBy("leaf", "words").agg(F.count("*").alias("times")), "voting-lines"
    )
    leaves = variants.groupBy("leaf").agg(F.count("*").alias("variants"), F.min("words").alias("template"))
    leaves = staging.table(leaves, "voting-leaves")
    mixed = broadcast_ids(leaves.where("variants > 1").select("leaf"))
    words = variants.join(mixed, "leaf", "left_semi").select(
        "leaf", "times", F.posexplode("words").alias("position", "word")
    )
    common = words.groupBy("leaf", "position", "word").agg(F.sum("times").alias("times"))
    best = common.groupBy("leaf", "position").agg(
        F.max(F.struct("times", "word")).alias("top"), F.sum("times").alias("all")
    )
    kept = F.when(2 * F.col("top.times") >= F.col("all"), F.col("top.word"))
    ordered = F.array_sort(F.collect_list(F.struct("position", kept.alias("word"))))
    voted = best.groupBy("leaf").agg(ordered.alias("places")).select(
        "leaf", F.col("places.word").alias("template")
    )
    return leaves.where("variants = 1").select("leaf", "template").union(voted)


def _with_template(lines: DataFrame, staging: Staging) -> DataFrame:
    """The lines that have a ``template``, without their words."""
    columns = ["row_key", "doc_id", "line_nos", "n_words", "copies", *SKETCH]
    repeated = broadcast_ids(staging.table(_repeated_lines(lines, staging), "repeated-lines"))
    first = lines.join(repeated, "variant").select(*columns, "template")
    rest = lines.join(repeated, "variant", "left_anti")
    rest = staging.table(rest.join(_busy_leaves(rest), "leaf", "left_semi").select(lines.columns), "other-lines")
    voted = rest.join(_voted_templates(rest, staging), "leaf").where(_fits("template"))
    return first.union(voted.select(*columns, F.xxhash64("leaf").alias("template")))


def _elsewhere(lines: DataFrame, staging: Staging) -> DataFrame:
    """Lines whose text is unlike the first document with their template."""
    first = lines.groupBy("template").agg(F.min(F.struct("doc_id", "row_key", *SKETCH)).alias("first"))
    first = broadcast_ids(staging.table(first, "first-documents"))
    differing = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"first.{c}"))) for c in SKETCH), F.lit(0))
    return lines.join(first, "template").where(differing > MAX_DIFFERING_BITS).drop("first", *SKETCH)


def recurring_lines(docs: DataFrame, staging: Staging) -> DataFrame:
    """``row_key`` and ``dropped``: numbers of the lines to drop, from 0.

    Each step's tables go as soon as the next one is stored, so that they don't add up.
    """
    lines = staging.table(parsed_lines(docs), "lines")
    busy = staging.table(_busy_leaves(lines), "busy-leaves")
    shared = staging.table(lines.join(broadcast_ids(busy), "leaf", "left_semi"), "shared-lines")
    staging.drop("lines", "busy-leaves")
    matching = staging.table(_with_template(shared, staging), "matching-lines")
    staging.drop(
        "shared-lines", "variants", "mixed-leaves", "repeated-lines", "other-lines", "voting-lines", "voting-leaves"
    )
    found = staging.table(_elsewhere(matching, staging), "lines-elsewhere")
    staging.drop("matching-lines", "first-documents")
    # Copies of one text mostly have the same number, and count as one document.
    recurring = found.groupBy("template").agg(
        (F.countDistinct("copies") + 1).alias("documents"), F.max("n_words").alias("n_words")
    ).where(_enough()).select("template")
    found = found.join(broadcast_ids(staging.table(recurring, "recurring-templates")), "template", "left_semi")
    return found.groupBy("row_key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("line_nos")))).alias("dropped"))


def drop_recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", dropped_col: str | None = None
) -> DataFrame:
    """The input with recurring lines taken out of its texts.

    All rows and columns stay, whatever their names, and texts without such lines are
    unchanged, NULL and empty ones too. ``dropped_col`` names a further column with the
    numbers of the dropped lines. Rows that repeat an id and text count as one document.
    """
    staging = Staging(docs.sparkSession, "recurring-lines")
    key = F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    keyed = docs.select(key.alias("row_key"), F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    found = staging.table(recurring_lines(keyed, staging), "dropped")
    staging.drop("lines-elsewhere", "recurring-templates")
    numbers = found.agg(F.count("*") + F.coalesce(F.sum(F.size("dropped")), F.lit(0))).first()[0]
    if numbers <= MAX_BROADCAST_IDS:  # otherwise the texts are shuffled
        found = F.broadcast(found)
    # The input's columns stay in a struct, away from those of the join.
    joined = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), key.alias("row_key"))
    joined = joined.join(found, "row_key", "left")
    given = {c: F.col("row").getField(c) for c in docs.columns}
    lines = F.split(given[text_col], "\n", -1)
    rest = F.filter(lines, lambda _, i: ~F.array_contains("dropped", i))
    given[text_col] = F.when(F.col("dropped").isNull(), given[text_col]).otherwise(F.array_join(rest, "\n"))
    columns = [value.alias(name) for name, value in given.items()]
    if dropped_col:
        columns.append(F.coalesce("dropped", F.array().cast("array<int>")).alias(dropped_col))
    return joined.select(*columns)
