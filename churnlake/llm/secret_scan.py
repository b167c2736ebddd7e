"""Secrets in texts: wide pattern search, then a random forest that removes false findings.

Candidates are values assigned to a credential's name, keys that begin as those of
a well-known issuer do, and long runs of key characters with a digit.

Everything is a DataFrame expression or a Spark ML model, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.tables import with_changes, with_text, written

MASK = "[secret]"
#: Words that make up names, paths and placeholders rather than random values.
DICTIONARY = ["access", "account", "admin", "api", "app", "article", "assets", "backup", "build", "category", "client",
              "com", "config", "content", "data", "date", "default", "demo", "download", "example", "file", "folder",
              "html", "http", "image", "img", "index", "item", "key", "line", "list", "login", "main", "name", "net",
              "number", "order", "org", "page", "password", "photo", "post", "product", "profile", "project", "release",
              "report", "sample", "secret", "service", "session", "static", "table", "test", "text", "token", "user",
              "value", "version", "www",
              "change", "enter", "environ", "false", "forgot", "getenv", "here", "invalid", "must", "none", "null", "optional",
              "placeholder", "process", "required", "reset", "string", "true", "undefined", "valid", "your"]
SECRET_WORDS = r"token|secret|passw(?:or)?d|pwd|api.?key|access.?key|private.?key|auth(?!ors?\b)|credential|bearer"
OTHER_WORDS = "sha-?[0-9]*|md5|checksum|digest|commit|revision|etag|uuid|guid|hash|isbn|order|version|image|file|url|href"
#: How keys of well-known issuers begin.
ISSUERS = ["AKIA", "ASIA", "AIza", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "rk_live_",
           "npm_", "SG.", "eyJ"]
_LETTER = r"\w+/.~-"
#: A credential's name and the sign that assigns its value.
_NAMED = rf"(?<![{_LETTER}])[{_LETTER}]{{0,200}}?(?i:{SECRET_WORDS})\w{{0,20}}" \
    r"""["'`]?\s{0,3}(?:=>|:=|[=:])\s{0,3}(?:(?i:bearer|basic|token) +)?+"""
#: Any value of 6 or more characters, up to its closing quote if it has one. More than 1000 escapes would fill the stack.
_ASSIGNED = "|".join(rf"(?<={q})(?=(?:\\.|[^{q}\\\r\n]){{6}})[^{q}\\\r\n]*+(?:\\.[^{q}\\\r\n]*+){{0,1000}}+(?={q})" for q in "\"'`") + r"""|[^\s"'`<>&,;]{6,}"""
_ISSUED = rf"(?<![A-Za-z0-9])(?:{'|'.join(ISSUERS).replace('.', '[.]')})[A-Za-z0-9_.-]{{10,}}"
#: 16 or more characters of keys and tokens, with a digit among them; "=" only pads the end.
_RANDOM = rf"""(?<![{_LETTER}])(?=[A-Za-z_+/.~-]*+[0-9])[{_LETTER}]{{16,}}+(?:==?(?![^\s"'`,;&)<>\]}}]))?+"""
#: Group 1 is what comes before an assigned value, group 2 or 3 the candidate.
CANDIDATE = rf"""({_NAMED}["'`]?)({_ASSIGNED})|({_ISSUED}|{_RANDOM})"""
FEATURES = ["issuer", "length", "transitions", "coverage", "path", "secret_words", "other_words", "assigned", "digits", "variety", "hex",
            "symbols"]
MAX_LABELLED = 20_000


def _features(value: Column, before: Column) -> dict[str, Column]:
    """What the forest looks at: the candidate itself and the words before it."""
    length = F.length(value).cast("double")
    change = F.lit("(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
    uncovered = F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    found = lambda text, pattern: F.when(text.rlike(pattern), 1.0).otherwise(0.0)
    return {
        "issuer": found(value, f"^({'|'.join(ISSUERS).replace('.', '[.]')})"),
        "length": length,
        "transitions": F.regexp_count(value, change) / length,
        "coverage": 1 - uncovered / length,
        "path": F.regexp_count(value, F.lit("[/._~-]")) / length + found(before, r"(?i)(://|www\.|[\\/])\S*$"),
        "secret_words": found(before, rf"(?i)({SECRET_WORDS})\W*\w*\W*$"),
        "other_words": found(before, rf"(?i)\b({OTHER_WORDS})\b\W*\w*\W*$"),
        "assigned": found(before, "[=:][ \"'`]*$"),
        "digits": F.regexp_count(value, F.lit("[0-9]")) / length,
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(40.0)),
        "hex": found(value, "^[0-9a-fA-F]+$"),
        "symbols": F.regexp_count(value, F.lit(r"[^\w/.~-]")) / length,
    }


def made_up_findings(spark: SparkSession, n: int = 6000) -> DataFrame:
    """Labelled findings to start from: ``before``, ``value``, ``label`` (1: a secret).

    All are invented: random values after the words that name a credential, and
    random or readable values in the places where scans report false findings.
    """
    hashed = lambda i: F.sha2(F.concat_ws("-", "id", F.lit(i)), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(hashed(1))), "[+/=]", "")
    word = lambda i: F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(F.xxhash64("id", F.lit(i)), F.lit(len(DICTIONARY))) + 1).cast("int"))
    pick = lambda names, i: F.element_at(F.array(*map(F.lit, names)), (F.pmod(F.xxhash64("id", F.lit(i)), F.lit(len(names))) + 1).cast("int"))
    number = F.pmod(F.xxhash64("id", F.lit(9)), F.lit(100_000)).cast("string")
    length = (F.lit(16) + F.pmod(F.xxhash64("id", F.lit(8)), F.lit(26))).cast("int")
    names = F.concat(word(2), pick([" ", "_", " the "], 3),
                     pick(["token", "secret", "password", "api_key", "auth_token", "access_key", "credential"], 4),
                     pick([" = \"", "=", ": ", ":\"", " = '", " is "], 5))
    places = F.concat(word(2), F.lit(" "), pick(["sha256", "md5", "checksum", "commit", "revision", "etag", "uuid", "digest"], 4),
                      pick([": ", " ", "=", " = \""], 5))
    prose = F.concat(word(2), F.lit(" "), word(3), F.lit(" "))
    issued = F.concat(pick(ISSUERS, 6), F.substr(F.when(F.col("id") % 2 == 0, F.upper(mixed)).otherwise(mixed), F.lit(1), length))
    named = F.concat(word(2), F.lit("_"), pick(["token", "secret", "password", "api_key", "PASSWORD", "access_key"], 4),
                     pick([" = \"", "=", ": ", ":\"", " = '"], 5))
    short = F.substr(mixed, F.lit(1), (F.lit(6) + F.pmod(F.xxhash64("id", F.lit(12)), F.lit(10))).cast("int"))
    chosen = F.concat(F.initcap(F.translate(F.concat(word(6), word(7)), "aeo", "430")), F.substring(number, 1, 3), pick(["", "!", "#", "$"], 13))
    letters = F.translate(F.upper(F.substr(mixed, F.lit(1), F.lit(16))), "0123456789", "QZXJKVWPGB")
    kinds = [
        (1, named, short), (1, named, chosen), (1, prose, F.concat(pick(["AKIA", "ASIA"], 6), letters)),
        (0, named, F.concat(word(6), pick(["_", ".", "-", ""], 13), word(7))),
        (0, named, F.concat(pick(["required", "optional", "string", "undefined", "process.environ.", "getenv(", "${", "your-"], 6), word(7))),
        (1, prose, issued), (1, names, issued), (0, prose, F.concat(pick(ISSUERS, 6), F.lit("example"), word(4), number)),
        (1, names, F.substring(F.sha1(hashed(0)), 1, 40)), (1, names, F.substr(mixed, F.lit(1), length)),
        (1, names, F.concat(pick(["key", "pat", "live", "prod"], 6), F.lit("_"), F.substr(mixed, F.lit(1), length))),
        (0, places, F.substring(hashed(0), 1, 40)),
        (0, places, F.regexp_replace(F.substring(hashed(0), 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")),
        (0, prose, F.concat_ws("_", word(4), word(5), word(6), number)),
        (0, F.concat(word(2), F.lit(" ")), F.concat(F.lit("/"), F.concat_ws("/", word(4), word(5), number, word(6)), F.lit(".html"))),
        (0, names, F.concat_ws("-", F.lit("example"), word(4), word(5), number)),
        (0, F.concat(word(2), F.lit(" ")), F.translate(F.substring(hashed(0), 1, 17), "abcdef", "012345")),
    ]
    rows = F.array(*(F.struct(F.lit(float(label)).alias("label"), before.alias("before"), value.alias("value"))
                     for label, before, value in kinds))
    return spark.range(n).select(F.element_at(rows, (F.col("id") % len(kinds) + 1).cast("int")).alias("row")).select("row.*")


def train_filter(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> PipelineModel:
    """Fit the forest on labelled findings (before, value, label), of which it takes at most ``max_labelled``."""
    rows = labelled.filter("value IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("before", "value")).limit(max_labelled)
    before = F.coalesce("before", F.lit(""))
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=7, seed=11),
    ]).fit(written(rows.select("label", *(c.alias(n) for n, c in _features(F.col("value"), before).items())), "labelled"))


def scan(documents: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Findings in ``documents`` (doc_id, text), one row for each, with the forest's verdict.

    Returns ``doc_id``, ``text_key`` (hash of the text), ``nth`` (order in the
    text), ``before`` (up to 40 characters), ``value``, ``probability`` and
    ``is_secret``. Texts that are NULL or hold no candidate have no rows; repeated
    rows are each reported. Without ``model`` one is trained on invented findings.
    """
    model = model or train_filter(made_up_findings(documents.sparkSession))
    # Marks around each candidate cut the text into what is between them and, at odd places, the candidates.
    marked = F.regexp_replace(F.translate("text", "\x01\x02", "\n\n"), CANDIDATE, "$1\x01$2$3\x02")
    last = lambda text: F.substring(text, -40, 40)
    pairs = lambda parts: F.transform(F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), lambda i: F.struct(
        F.when(i > 1, last(F.concat(last(F.get(parts, i - 2)), last(F.get(parts, i - 1))))).otherwise(last(F.get(parts, i - 1))).alias("before"),
        F.get(parts, i).alias("value")))
    found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter(F.col("text").rlike(CANDIDATE)) \
        .select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.flatten(
            F.transform(F.array(F.split(marked, "[\x01\x02]")), pairs))).alias("nth", "found")) \
        .select("doc_id", "text_key", "nth", "found.*")
    features = _features(F.col("value"), F.col("before"))
    return model.transform(found.select("*", *(c.alias(n) for n, c in features.items()))).select(
        "doc_id", "text_key", "nth", "before", "value", vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1).alias("is_secret"))


def mask_secrets(documents: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``MASK``, rows and other columns unchanged.

    NULL and empty texts stay as they are, and rows that repeat are masked alike.
    Columns may have any name.
    """
    secrets = written(scan(documents, model).filter("is_secret").groupBy("doc_id", "text_key")
                      .agg(F.collect_set("value").alias("values")), "secrets")
    text, values = F.col("row")["text"], F.col("change")["values"]
    longest_first = F.array_sort(values, lambda a, b: F.length(b) - F.length(a))
    whole = lambda value: F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
    masked = F.aggregate(longest_first, text, lambda text, value: F.regexp_replace(text, whole(value), F.lit(MASK)))
    rows = with_changes(documents, secrets, 40 + F.length(F.array_join("values", "")))
    return with_text(rows, F.when(values.isNull(), text).otherwise(masked), documents.columns)
