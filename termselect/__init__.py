"""Find the terms that best distinguish each category of a labelled text corpus, on Spark."""

from termselect.operators.counting import Counts
from termselect.operators.documents import labelled_documents
from termselect.operators.report import report_lines
from termselect.operators.scoring import chi_square_scores
from termselect.operators.selection import (
    merged_dictionary,
    select_from_counts,
    select_terms,
)
from termselect.operators.tokens import tokenize
from termselect.sources.json_lines import read_reviews
from termselect.sources.statistics import read_statistics, write_statistics
from termselect.sources.text_files import read_stopwords, write_report

__all__ = [
    "Counts",
    "chi_square_scores",
    "labelled_documents",
    "merged_dictionary",
    "read_reviews",
    "read_statistics",
    "read_stopwords",
    "report_lines",
    "select_from_counts",
    "select_terms",
    "tokenize",
    "write_report",
    "write_statistics",
]
