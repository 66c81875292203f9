"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. See ``queries`` for examples of each operator.
"""

from termselect.llm.decontamination import mark_contamination
from termselect.llm.hamming_search import nearest_codes, sign_code
from termselect.llm.kernels.attention import Shape
from termselect.llm.kernels.byte_bpe import ByteBpe
from termselect.llm.language_id import LanguageIdentifier
from termselect.llm.line_dedup import drop_repeated_lines
from termselect.llm.lm_scoring import score_texts
from termselect.llm.quality import QualityRanker, score_quality
from termselect.llm.simhash import drop_near_copies, near_copy_groups
from termselect.llm.tokenization import decode_ids, encode_texts, round_trip
from termselect.llm.toxicity import ToxicityClassifier
from termselect.llm.url_filter import UrlRule, judge_urls

__all__ = [
    "ByteBpe",
    "LanguageIdentifier",
    "QualityRanker",
    "Shape",
    "ToxicityClassifier",
    "UrlRule",
    "decode_ids",
    "drop_near_copies",
    "drop_repeated_lines",
    "encode_texts",
    "judge_urls",
    "mark_contamination",
    "near_copy_groups",
    "nearest_codes",
    "round_trip",
    "score_quality",
    "score_texts",
    "sign_code",
]
