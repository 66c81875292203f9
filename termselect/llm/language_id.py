"""Document language identification using error-correcting output codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termselect.llm.kernels.output_codes import OutputCodeClassifier
from termselect.llm.rows import with_struct_fields
from termselect.llm.sampling import sample_minibatches, get_valid_labels
from termselect.llm.tasks import apply_text_kernel, record

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Assigns each language a codeword and predicts each bit from a text's character n-grams.

    The codewords are well separated, so nearest-codeword decoding tolerates a few bit errors.
    """

    languages: pa.StringArray
    model: OutputCodeClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_rows: int = 20_000,
        max_bytes: int = 8 * 2**20,
        steps: int = 64,
        label_col: str = "lang",
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> LanguageIdentifier:
        """Train on a sample balanced across languages.

        Args:
            docs: Documents labelled with their language. Duplicate ids count as one example. Rows
                with a null id or language, ids with conflicting labels and all other columns are
                ignored. If no rows remain, the model predicts ``und`` for every text.
            max_rows: Maximum number of documents in the sample.
            max_bytes: Maximum bytes of text in the sample. Training needs about 8 times this much
                memory.
            steps: The number of minibatches per codeword bit, each with about 256 kB of text.
            label_col: The language column.
            id_col: The id column.
            text_col: The text column.
        """
        labels = get_valid_labels(docs, id_col, label_col).selectExpr(
            "id", "string(label) AS label"
        )
        batches = sample_minibatches(
            docs, labels, max_rows, max_bytes, id_col, text_col
        )
        seen_languages = {
            language for batch in batches for language in batch["label"].to_pylist()
        }
        languages = pa.array(sorted(seen_languages) or [UNDETERMINED])
        examples = [
            (b["text"], pc.index_in(b["label"], languages).to_numpy()) for b in batches
        ]
        return cls(languages, OutputCodeClassifier.fit(examples, len(languages), steps))

    def predict(
        self, docs: DataFrame, min_margin: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Add or replace the ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns.

        Each row is classified independently on its full text, without a shuffle. ``docs`` may be
        empty. A prediction is ambiguous if the top two scores differ by less than ``min_margin``.
        Ties are broken alphabetically. A text that is null or has no letters is labelled ``und``,
        scores 0 and is ambiguous.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN"
        predictions = apply_text_kernel(
            lambda texts: broadcast_model.value._judge(texts, min_margin),
            text_col,
            schema,
        )
        return with_struct_fields(docs, predictions)

    def _judge(self, texts: pa.Array, min_margin: float) -> pa.StructArray:
        probabilities = self.model.probabilities(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        top_language = self.languages.take(probabilities.argmax(axis=1))
        language = pc.if_else(has_letter, top_language, UNDETERMINED)
        probabilities[np.asarray(pc.equal(language, UNDETERMINED))] = 0
        second_score, top_score = np.sort(np.pad(probabilities, ((0, 0), (1, 0)))).T[
            -2:
        ]
        return record(
            lang_pred=language,
            score=top_score,
            ambiguous=top_score - second_score < min_margin,
        )
