"""Synthetic training data for the randomness model, for corpora with no labelled samples.

Random strings are hash digests in the encodings commonly used for keys. Ordinary identifiers are corpus
words or common code words joined using standard naming conventions, plus placeholders such as "xxxx".
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    right,
    sha2,
    size,
    split,
    substr,
    translate,
    unhex,
    upper,
    xxhash64,
)

from txnsieve.llm.sampling import sample_per_label
from txnsieve.llm.secret_scan import SAMPLES_PER_CLASS

MAX_SOURCE_DOCUMENTS = 200

# Words commonly used in identifiers in source code, configuration and URLs.
CODE_WORDS = """
    abstract access account adapter address application array async attribute authentication backup batch buffer
    builder button cache callback category check class client column command component config connection content
    context controller count create customer database default delete description dispatch document download element
    engine environment error event exception execute export factory field file filter format function get global
    group handler header helper http image index information input instance interface item java job json key layout
    length library link list listener load local logger manager mapping max message method model module network next
    node number object option order output package page parser path payment policy private process product profile
    property provider proxy public query queue quick read record register remove repository request resource response
    result review row schema search security server service session set settings size socket source sql state status
    storage stream string support system table task template test thread timeout transaction type update url user
    utils validate value version view widget window with worker workflow write xml zone
""".split()
# Characters used in separator lines, padding and redacted values.
_FILLER_CHARS = "-_+/0aAxX"


def bootstrap_samples(
    docs: DataFrame, max_source_docs: int = MAX_SOURCE_DOCUMENTS
) -> DataFrame:
    """Generate (`text`, `is_random`) training rows, using words from at most `max_source_docs` full texts in `docs`."""
    seeds = docs.sparkSession.range(SAMPLES_PER_CLASS)
    source_docs = sample_per_label(
        docs.select(lit(0).alias("label"), "text"), max_source_docs
    )
    # Match whole words only, so that letters inside a key in the corpus are not mistaken for a word.
    corpus_phrases = regexp_extract_all(
        lower("text"), lit(r"(?<!\S)([a-z]{2,15}(?: [a-z]{2,15}){2})(?=[\s.,]|$)")
    )
    vocabulary = split(lit(" ".join(CODE_WORDS)), " ")
    code_phrase = concat_ws(
        " ",
        *[_choose_by_hash(vocabulary, "id", lit(position)) for position in range(3)],
    )
    phrases = source_docs.select(explode(corpus_phrases).alias("phrase")).union(
        seeds.select(code_phrase)
    )
    filler_chars = split(lit(_FILLER_CHARS), "")
    placeholders = seeds.select(
        repeat(_choose_by_hash(filler_chars, "id"), (8 + col("id") % 24).cast("int"))
    )
    negatives = phrases.select(_generate_identifier(col("phrase")).alias("text")).union(
        placeholders.distinct()
    )
    positives = seeds.select(_generate_random_string(col("id")).alias("text"))
    return negatives.withColumn("is_random", lit(False)).union(
        positives.withColumn("is_random", lit(True))
    )


def _choose_by_hash(choices: Column, *seed_cols: Column | str) -> Column:
    return get(choices, pmod(xxhash64(*seed_cols), size(choices)).cast("int"))


def _generate_identifier(phrase: Column) -> Column:
    number = pmod(xxhash64(phrase), lit(3000)).cast("string")
    suffixes = array(
        *[lit("")] * 6,
        concat(lit(" "), number),
        concat(lit(" v"), right(number, lit(1))),
    )
    words = concat(phrase, _choose_by_hash(suffixes, phrase, lit("suffix")))
    pascal_case = translate(initcap(words), " ", "")
    styles = array(
        *[translate(words, " ", separator) for separator in ("_", "-", "/", "")],
        *[translate(upper(words), " ", separator) for separator in ("_", "")],
        pascal_case,
        concat(left(words, lit(1)), substr(pascal_case, lit(2))),
    )
    return _choose_by_hash(styles, phrase, lit("style"))


def _generate_random_string(seed: Column) -> Column:
    digest = left(sha2(seed.cast("string"), 256), lit(48))
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/", "")
    encodings = array(
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    )
    return _choose_by_hash(encodings, seed)
