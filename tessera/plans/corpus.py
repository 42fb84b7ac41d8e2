"""Corpus assembly: labelled source corpora, per-corpus caps, JSON-lines ingest and round trips."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.article_lines import parse_article_lines
from tessera.functions.text import has_words
from tessera.session import broadcast_if_bounded, work_path
from tessera.sources import tables
from tessera.sources.jsonlines import files_matching, read_json_lines, write_json_lines
from tessera.sources.schemas import ARTICLE_JSON

#: Corpus directory tables are configuration; larger ones are joined without broadcast.
MAX_BROADCAST_DIRS = 10_000
#: Lists of corpus files up to this length are broadcast (about 20 MB).
MAX_BROADCAST_FILES = 100_000
#: Up to so many files with broken lines are read again by name; with more, all files are.
MAX_NAMED_FILES = 1_000
#: Directories listed at the same time, since each waits for the file system.
LISTINGS_AT_ONCE = 16


def labelled_dirs(corpus_dirs: DataFrame) -> DataFrame:
    """``(corpus, label)`` of the directories that carry a label."""
    return corpus_dirs.where(F.col("label").isNotNull()).select("corpus", "label")


def label_articles(articles: DataFrame, corpus_dirs: DataFrame) -> DataFrame:
    """Articles of labelled corpora with their label; corpus names match exactly."""
    dirs = broadcast_if_bounded(labelled_dirs(corpus_dirs), MAX_BROADCAST_DIRS)
    return articles.join(dirs, "corpus")


def labelled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of labelled corpora (copies not yet removed), with their label."""
    return label_articles(tables.articles(spark, data_dir), tables.corpus_dirs(spark, data_dir))


def unlabelled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of corpora that are listed without a label (copies not yet removed)."""
    dirs = tables.corpus_dirs(spark, data_dir).where(F.col("label").isNull()).select("corpus")
    return tables.articles(spark, data_dir).join(broadcast_if_bounded(dirs, MAX_BROADCAST_DIRS), "corpus", "left_semi")


def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of the labelled corpora: one row per article id with its corpus label.

    Articles of unlabelled or unknown corpora are left out; text is passed through
    unchanged, nulls included.
    """
    return labelled_articles(spark, data_dir).dropDuplicates(["id"]).select("id", "text", "corpus", "label")


def capped_corpus(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """The ``n`` smallest ids (as strings) of each labelled corpus, with their rank.

    The rank filter lets Spark insert a partial per-group limit before the shuffle,
    so a large corpus sends at most ``n`` rows per map task to the final ranking.
    Copies share their id and so their dense rank, and collapse after the cut.
    """
    rows = labelled_articles(spark, data_dir).select("id", "corpus", "label")
    # Ranked first within slices by id, so that no task sorts a whole corpus, however large n is.
    part = Window.partitionBy("corpus", F.pmod(F.xxhash64("id"), F.lit(256))).orderBy("id")
    rows = rows.withColumn("part_rank", F.dense_rank().over(part)).where(F.col("part_rank") <= n).drop("part_rank")
    w = Window.partitionBy("corpus").orderBy("id")
    ranked = rows.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= n)
    return ranked.dropDuplicates(["id"]).select("id", "corpus", "label", F.col("rank").cast("int").alias("rank"))


def read_labelled_directories(spark: SparkSession, json_root: str, corpus_dirs: DataFrame) -> DataFrame:
    """Read the lines of each labelled corpus directory's files as articles, broken ones with their reason.

    ``corpus_dirs`` names each directory's file pattern relative to ``json_root``. All
    directories are read in one scan, however many there are, and a row gets its corpus
    and label from the file it came from. A pattern that matches no file is an error.
    Columns: ``file, line, corpus, label`` and those of :func:`parse_article_lines`.
    """
    dirs = corpus_dirs.where("label IS NOT NULL").select("corpus", "label", "path_glob").distinct().collect()
    if not dirs:
        return parse_article_lines(spark.createDataFrame([], "file string, line string, corpus string, label int"))
    patterns = {r["path_glob"]: os.path.join(json_root, r["path_glob"]) for r in dirs}
    with ThreadPoolExecutor(LISTINGS_AT_ONCE) as pool:
        files = dict(zip(patterns, pool.map(lambda pattern: files_matching(spark, pattern), patterns.values()), strict=True))
    owners = [(file, r["corpus"], r["label"]) for r in dirs for file in files[r["path_glob"]]]
    lines = spark.read.text(list(patterns.values())).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    labels = spark.createDataFrame(owners, "file string, corpus string, label int")
    return parse_article_lines(lines.join(broadcast_if_bounded(labels, MAX_BROADCAST_FILES), "file"))


def ingest_corpus(spark: SparkSession, json_root: str, corpus_dirs: DataFrame, out_path: str, broken_path: str | None = None) -> DataFrame:
    """Load labelled corpus directories, drop repeated copies, flag usable texts and write the table.

    Writes Parquet to ``out_path`` and returns the written table read back:
    ``id, title, text, corpus, label, has_words``. Lines that hold no article go to
    ``broken_path`` (``out_path`` with ``-broken`` added by default) as ``file, line, reason``.
    Files are read once, those with broken lines a second time for these.
    """
    rows = read_labelled_directories(spark, json_root, corpus_dirs)
    seen = Observation()
    noted = rows.observe(seen, F.collect_set(F.when(F.col("reason").isNotNull(), F.col("file"))).alias("broken"))
    corpus = noted.where("reason IS NULL").dropDuplicates(["id"])
    result = corpus.select("id", "title", "text", "corpus", "label", has_words(F.col("text")).alias("has_words"))
    result.write.parquet(out_path)
    # If Spark has nothing to tell, or too many names, all files are read again.
    files = seen.get.get("broken")
    with_broken = rows if files is None or len(files) > MAX_NAMED_FILES else rows.where(F.col("file").isin(list(files)))
    write_broken_lines(with_broken, broken_path or f"{out_path}-broken")
    return spark.read.parquet(out_path)


def broken_lines(parsed: DataFrame) -> DataFrame:
    """The lines that hold no article, unchanged, with their file and reason."""
    return parsed.where("reason IS NOT NULL").drop("id", "url", "title", "text", "corpus", "label")


def write_broken_lines(parsed: DataFrame, path: str) -> None:
    broken_lines(parsed).write.parquet(path)


def newest_articles(parsed: DataFrame) -> DataFrame:
    """Each article's row of largest ``line_no``, whole."""
    fields = ["url", "title", "text", "file", "line_no"]
    newest = parsed.where("reason IS NULL").groupBy("id").agg(F.max_by(F.struct(*fields), "line_no").alias("newest"))
    return newest.select("id", "newest.*")


def load_article_lines(lines: DataFrame, corpus_dirs: DataFrame, out_path: str, broken_path: str) -> DataFrame:
    """Load landed lines (``line_no, file, line``) into a labelled corpus; returns the written table.

    The newest version of each article counts. Its label is that of its file's directory,
    null for directories without one. Broken lines go to ``broken_path``.
    """
    parsed = parse_article_lines(lines)
    write_broken_lines(parsed, broken_path)
    dirs = labelled_dirs(corpus_dirs).withColumnRenamed("corpus", "folder")
    newest = newest_articles(parsed).withColumn("folder", F.substring_index("file", "/", 1))
    newest.join(broadcast_if_bounded(dirs, MAX_BROADCAST_DIRS), "folder", "left").drop("folder").write.parquet(out_path)
    return lines.sparkSession.read.parquet(out_path)


def article_files_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(id, url, title, text, file, line_no, label)``: the newest version of every landed article."""
    out_dir = out_dir or work_path(spark, "article-files")
    lines, dirs = tables.article_lines(spark, data_dir), tables.corpus_dirs(spark, data_dir)
    return load_article_lines(lines, dirs, os.path.join(out_dir, "corpus"), os.path.join(out_dir, "broken"))


def article_files_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, file, line, reason)``: every landed line that can't be loaded as an article."""
    return broken_lines(parse_article_lines(tables.article_lines(spark, data_dir)))


def article_json_round_trip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every article row as JSON lines and read the files back with an explicit schema."""
    out_path = out_path or work_path(spark, "articles-json")
    rows = tables.articles(spark, data_dir)
    write_json_lines(rows, out_path)
    return read_json_lines(spark, out_path, ARTICLE_JSON)


# Reference SQL (DuckDB, over views named like the tables) -------------------------------------

_PARSED_LINES_SQL = """
WITH kinds AS (SELECT *, regexp_full_match(line, '[ \\t\\n\\r\\f\\x0B]*') AS blank, json_valid(line) AS valid FROM article_lines),
     typed AS (SELECT *, CASE WHEN valid AND NOT blank THEN json_type(line) END AS kind FROM kinds),
     fields AS (SELECT *, CASE WHEN kind = 'OBJECT' THEN {'id': json_type(line, '$.id'), 'url': json_type(line, '$.url'),
                       'title': json_type(line, '$.title'), 'text': json_type(line, '$.text')} END AS f FROM typed),
     parsed AS (SELECT line_no, file, line,
                       CASE WHEN blank THEN 'empty' WHEN NOT valid THEN 'malformed' WHEN kind <> 'OBJECT' THEN 'not_object'
                            WHEN coalesce(f.id, '') <> 'VARCHAR' OR coalesce(f.url, 'NULL') NOT IN ('VARCHAR', 'NULL')
                              OR coalesce(f.title, 'NULL') NOT IN ('VARCHAR', 'NULL') OR coalesce(f.text, 'NULL') NOT IN ('VARCHAR', 'NULL')
                            THEN 'bad_field' END AS reason FROM fields)"""

ARTICLE_FILES_QUARANTINE_SQL = f"{_PARSED_LINES_SQL} SELECT * FROM parsed WHERE reason IS NOT NULL"

ARTICLE_FILES_INGEST_SQL = f"""{_PARSED_LINES_SQL},
     good AS (SELECT json_extract_string(line, '$.id') AS id, * FROM parsed WHERE reason IS NULL),
     newest AS (SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1)
SELECT id, json_extract_string(line, '$.url') AS url, json_extract_string(line, '$.title') AS title,
       json_extract_string(line, '$.text') AS text, file, line_no, label
FROM newest LEFT JOIN corpus_dirs ON corpus = split_part(file, '/', 1)
"""

LABELLED_CORPUS_SQL = """
SELECT a.id, any_value(a.text) AS text, any_value(a.corpus) AS corpus, any_value(d.label) AS label
FROM articles a JOIN corpus_dirs d ON d.corpus = a.corpus
WHERE d.label IS NOT NULL
GROUP BY a.id
"""

CAPPED_CORPUS_SQL = """
WITH labelled AS (
    SELECT DISTINCT a.id, a.corpus, d.label FROM articles a JOIN corpus_dirs d ON d.corpus = a.corpus
    WHERE d.label IS NOT NULL),
ranked AS (SELECT id, corpus, label, CAST(row_number() OVER (PARTITION BY corpus ORDER BY id) AS INTEGER) AS rank
           FROM labelled)
SELECT id, corpus, label, rank FROM ranked WHERE rank <= 500
"""

ARTICLE_JSON_ROUND_TRIP_SQL = "SELECT id, url, title, text, corpus FROM articles"

CORPUS_INGEST_SQL = """
SELECT a.id, any_value(a.title) AS title, any_value(a.text) AS text, any_value(a.corpus) AS corpus,
       any_value(d.label) AS label,
       coalesce(regexp_matches(lower(any_value(a.text)), '[a-z]'), false) AS has_words
FROM articles a JOIN corpus_dirs d ON d.corpus = a.corpus
WHERE d.label IS NOT NULL
GROUP BY a.id
"""
