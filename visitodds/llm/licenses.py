"""License detection: match notices to templates by TF-IDF cosine similarity, or inherit the nearest license file."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    when,
)

from visitodds.llm.execution import checkpoint, map_texts
from visitodds.llm.expressions import text_or_empty
from visitodds.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from visitodds.operators.skew import skew_join

MIN_SIMILARITY = 0.7
UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[cs]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser|lib))?$"
)

# A passage is a candidate notice if it contains one of these keywords.
_KEYWORD_PATTERN = "licen[cs]|copyright|rights reserved|permission|redistribut|public domain|creative commons|cc[ -]?(?:by|0)|gpl"
_KEYWORD_RE = re.compile(_KEYWORD_PATTERN, re.IGNORECASE)
_TERM_RE = re.compile(r"\d+(?:\.\d+)?|[^\W\d_]+")
_PARAGRAPH_BREAK_RE = re.compile(r"\n[^\w\n]*\n")
_SENTENCE_BREAK_RE = re.compile(r"\n|(?<=\w\w)\.[ \t]")
_MAX_PARAGRAPHS = 4
_MATCH_TYPE = pa.struct({"license": pa.string(), "similarity": pa.float64()})


def _terms(text: str) -> Counter[str]:
    """Count unigrams and bigrams of words and version numbers, ignoring case, punctuation and comment markers."""
    words = _TERM_RE.findall(text.lower().replace("licence", "license"))
    return Counter([*words, *map(" ".join, pairwise(words))])


def extract_notices(text: str) -> Iterator[str]:
    """Yield every sentence, paragraph and short run of consecutive paragraphs that contains license keywords."""
    for has_keyword, run in groupby(
        _PARAGRAPH_BREAK_RE.split(text),
        key=lambda paragraph: bool(_KEYWORD_RE.search(paragraph)),
    ):
        paragraphs = list(run) if has_keyword else []
        for first, paragraph in enumerate(paragraphs):
            yield from filter(_KEYWORD_RE.search, _SENTENCE_BREAK_RE.split(paragraph))
            for last in range(first, min(first + _MAX_PARAGRAPHS, len(paragraphs))):
                yield "\n".join(paragraphs[first : last + 1])


class TemplateIndex:
    """Inverted index of L2-normalised TF-IDF vectors for (license, text) templates.

    IDF is based on the number of licenses that use a term. Out-of-vocabulary terms get the highest weight, so that
    unrelated words in a passage lower its similarity to every template.
    """

    def __init__(
        self,
        templates: Iterable[tuple[str, str]] = TEMPLATES,
        min_similarity: float = MIN_SIMILARITY,
    ) -> None:
        term_counts = [(name, _terms(text)) for name, text in sorted(templates)]
        self.licenses = [name for name, _ in term_counts]
        self._min_similarity = min_similarity
        self._users = Counter(
            term
            for _, term in {
                (name, term) for name, terms in term_counts for term in terms
            }
        )
        self._license_count = len(set(self.licenses))
        postings = defaultdict(list)
        for template_id, (_, terms) in enumerate(term_counts):
            for term, weight in self._vector(terms).items():
                postings[term].append((template_id, weight))
        self._postings = {
            term: tuple(map(np.array, zip(*entries, strict=True)))
            for term, entries in postings.items()
        }

    def _vector(self, terms: Counter[str]) -> dict[str, float]:
        idf_numerator = self._license_count + 2
        doc_freq = self._users
        weights = {
            term: count * math.log(idf_numerator / (doc_freq.get(term, 0) + 1))
            for term, count in terms.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def cosines(self, passage: str) -> np.ndarray:
        """Return the passage's cosine similarity to each template, accumulated over their shared terms."""
        scores = np.zeros(len(self.licenses))
        for term, weight in self._vector(_terms(passage)).items():
            if term in self._postings:
                template_ids, weights = self._postings[term]
                scores[template_ids] += weight * weights
        return scores.round(9)

    def match(self, text: str) -> tuple[str, float] | None:
        """Return the detected license and the highest similarity among its matching notices, or None if none match.

        Each notice is matched to its most similar template, subject to the similarity threshold. The longest matching
        notice determines the license, since one license text may contain another, but any grant takes precedence over
        "all rights reserved". Ties are broken by license name.
        """
        candidates = []
        for passage in set(extract_notices(text)):
            scores = self.cosines(passage)
            if scores.max(initial=-1) >= self._min_similarity:
                candidates.append(
                    (self.licenses[scores.argmax()], len(passage), scores.max())
                )
        if not candidates:
            return None
        best_license, _, _ = min(
            candidates,
            key=lambda match: (match[0] == RIGHTS_RESERVED, -match[1], match[0]),
        )
        return best_license, max(
            score for name, _, score in candidates if name == best_license
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Apply ``match`` to a batch of texts."""
        has_keyword = pc.match_substring_regex(
            texts, _KEYWORD_PATTERN, ignore_case=True
        )
        return pa.array(
            [
                text and self.match(text)
                for text in pc.if_else(has_keyword, texts, None).to_pylist()
            ],
            _MATCH_TYPE,
        )


def scan_licenses(files: DataFrame, index: TemplateIndex | None = None) -> DataFrame:
    """Detect the license of each (``doc_id``, ``repository``, ``path``, ``text``) row.

    Returns ``doc_id``, ``repository``, ``path``, ``license``, ``similarity``, ``license_path`` (the file that declares
    the license) and ``origin``, which is one of:

    - ``header``: the file has its own notice, anywhere in its text.
    - ``license_file``: the file has a name like LICENSE or COPYING. If no template matches, its license is
      ``NOASSERTION``, which is inherited like any other, since the file still sets its own terms.
    - ``inherited``: from the nearest enclosing directory with a license file. If it has several, the one with the
      highest similarity is used, with ties broken by license name and path.
    - ``none``: ``license``, ``similarity`` and ``license_path`` are null.

    Null text is treated as having no notice. Files with a null repository or path are excluded from inheritance.
    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    index_bc = files.sparkSession.sparkContext.broadcast(index or TemplateIndex())
    result_type = "struct<license: string, similarity: double>"
    match = map_texts(
        files.sparkSession,
        text_or_empty(),
        lambda texts: index_bc.value.matches(texts),
        result_type,
    )
    matched = files.select("doc_id", "repository", "path", match.alias("match"))
    file_info = _with_directory_info(checkpoint(matched, "license-notices"))

    joined = skew_join(
        file_info.drop("folders"),
        _resolve_inherited_licenses(file_info),
        "directory",
        "left",
    )
    origin = expr(
        """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
        WHEN inherited IS NOT NULL THEN 'inherited' ELSE 'none' END"""
    )
    resolved = joined.withColumn("terms", coalesce("own", "inherited"))
    return resolved.select(
        "doc_id", "repository", "path", "terms.*", origin.alias("origin")
    )


def _directory_key(folders: Column) -> Column:
    """Build a directory join key from the row's repository and ``folders``; null if either is null."""
    return concat(
        F.hex(col("repository").cast("string")), lit("/"), array_join(folders, "/")
    )


def _with_directory_info(matched: DataFrame) -> DataFrame:
    """Add each file's parent ``folders``, ``directory`` key, ``is_license_file`` flag and ``own`` declared license."""
    with_parts = matched.withColumn(
        "parts", expr("filter(split(path, '/'), part -> part NOT IN ('', '.'))")
    )
    folders = expr("slice(parts, 1, greatest(size(parts) - 1, 0))")
    is_license_file = try_element_at("parts", lit(-1)).rlike(LICENSE_FILE_PATTERN)
    license_name = coalesce("match.license", when(is_license_file, UNRECOGNISED))
    own_license = struct(
        license_name.alias("license"),
        "match.similarity",
        col("path").alias("license_path"),
    )
    return with_parts.select(
        "doc_id",
        "repository",
        "path",
        folders.alias("folders"),
        _directory_key(folders).alias("directory"),
        is_license_file.alias("is_license_file"),
        when(license_name.isNotNull(), own_license).alias("own"),
    )


def _resolve_inherited_licenses(file_info: DataFrame) -> DataFrame:
    """Resolve each directory's nearest license file. Ancestors are exploded per directory rather than per file."""
    keyed_files = file_info.filter("directory IS NOT NULL")
    sort_key = expr("struct(-nvl(own.similarity, 0), own.license, path)")
    dir_licenses = keyed_files.filter("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    dir_licenses = dir_licenses.agg(min_by("own", sort_key).alias("terms"))

    directories = checkpoint(
        keyed_files.select("directory", "repository", "folders").distinct(),
        "directories",
    )
    ancestors = directories.withColumn(
        "depth", expr("explode(sequence(0, size(folders)))")
    ).select(
        "directory",
        "depth",
        _directory_key(expr("slice(folders, 1, depth)")).alias("ancestor"),
    )
    ancestor_licenses = skew_join(ancestors, dir_licenses, "ancestor", "inner")
    return ancestor_licenses.groupBy("directory").agg(
        max_by("terms", "depth").alias("inherited")
    )
