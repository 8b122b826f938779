"""Extract the main text of web pages using a per-host consensus on its DOM path.

Scoring a page in isolation picks the wrong container when a short article has a long sidebar.
However, a site is built from a few templates, so the article's path stands out across its pages.
Each page votes for its best containers, Spark sums the votes by host and path, and a second pass
extracts the text at the winning paths. Voting shuffles only paths and numeric values.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    struct,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.decisions import BROADCAST_BYTES, join_lookup
from tillhouse.llm.html_page import Page
from tillhouse.llm.tasks import map_texts
from tillhouse.sources.scratch import materialize

_CANDIDATES_PER_PAGE = 3
_HOST_IN_URL = r"^\s*(?:[a-z][a-z\d+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"


def find_consensus_paths(
    pages: DataFrame, max_paths: int = 4, min_votes: float = 1.5, min_share: float = 0.1
) -> DataFrame:
    """Return the top-voted content ``paths`` in the ``html`` of each ``host``, best first.

    Each page splits one vote across its candidates in proportion to their scores. Votes are
    deduplicated by path and text, so neither a site-wide notice nor a heavily duplicated page can
    win by repetition. A path needs at least ``min_votes``, and at least ``min_share`` of the votes
    for its host's top path.
    """

    def compute_votes(batch: pa.RecordBatch) -> list[tuple]:
        votes = []
        for host, html in zip(batch["host"].to_pylist(), batch["text"].to_pylist()):
            page = Page(html)
            candidates = page.candidates(_CANDIDATES_PER_PAGE)
            total_score = sum(score for _, score in candidates)
            for path in dict(candidates):
                share = (
                    sum(
                        score
                        for candidate_path, score in candidates
                        if candidate_path == path
                    )
                    / total_score
                )
                content_hash = xxh64_intdigest(page.text_at(path).encode()) >> 1
                votes.append((host, path, content_hash, share))
        return votes

    pages_with_host = pages.select(_host(), col("html").alias("text")).dropna(
        subset="host"
    )
    rank = row_number().over(Window.partitionBy("host").orderBy(desc("votes"), "path"))
    # Spark applies the top-k limit within each task first, so a huge host shuffles only a few rows.
    top_paths = (
        map_texts(
            pages_with_host,
            compute_votes,
            "host string, path string, content long, share double",
        )
        .groupBy("host", "path", "content")
        .agg(F.max("share").cast("decimal(7,6)").alias("share"))
        .groupBy("host", "path")
        .agg(F.sum("share").alias("votes"))
        .filter(col("votes") >= min_votes)
        .withColumn("place", rank)
        .filter(col("place") <= max_paths)
        .groupBy("host")
        .agg(
            sort_array(collect_list(struct("place", "path", "votes"))).alias("leaders")
        )
    )
    vote_threshold = min_share * col("leaders")[0]["votes"]
    winners = F.filter(
        "leaders", lambda candidate: candidate["votes"] >= vote_threshold
    )
    return top_paths.select("host", winners["path"].alias("paths"))


def extract_main_text(
    pages: DataFrame,
    paths: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row with the article ``text`` per input row of ``page_id``, ``url`` and ``html``.

    Text blocks are joined with newlines, with character references decoded and whitespace
    collapsed. ``path`` is the highest-ranked of the host's ``paths`` present in the page; ``paths``
    defaults to the consensus computed from ``pages``. If no path matches or the page has no host,
    its own best container is used and ``by_consensus`` is false. Null HTML or a page containing
    only boilerplate produces empty text.
    """
    paths = materialize(find_consensus_paths(pages)) if paths is None else paths
    rows = pages.select("page_id", "url", _host(), col("html").alias("text"))
    rows = join_lookup(rows, paths, ["host"], "page_id", broadcast_bytes)

    def extract_batch(batch: pa.RecordBatch) -> dict:
        results = map(_extract, batch["text"].to_pylist(), batch["paths"].to_pylist())
        columns = dict(zip(("text", "path", "by_consensus"), zip(*results)))
        return {"page_id": batch["page_id"], "url": batch["url"], **columns}

    id_type = dict(rows.dtypes)["page_id"]
    schema = (
        f"page_id {id_type}, url string, text string, path string, by_consensus boolean"
    )
    n_chars = length("text").cast("long").alias("n_chars")
    extracted = map_texts(rows, extract_batch, schema)
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def _extract(html: str, winners: list[str] | None) -> tuple[str, str | None, bool]:
    page = Page(html)
    for path in winners or ():
        if (text := page.text_at(path)) is not None:
            return text, path, True
    for path, _ in page.candidates(1):
        return page.text_at(path), path, False
    return "", None, False


def _host() -> Column:
    hostname = regexp_extract(lower("url"), _HOST_IN_URL, 1)
    return nullif(hostname, lit("")).alias("host")
