"""Language identification by cross-parsing, following Ziv and Merhav (1993).

A text is parsed greedily into the longest phrases that occur in a language's reference text, which
a suffix automaton finds with one transition per byte. A pointer to a phrase costs log2 of the
reference length in bits, so the phrase count times that cost estimates the cross entropy. The
language with the lowest estimate is chosen. Text is lowercased, and non-letters separate words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girolake.functions import columns, literal
from girolake.llm.automaton import ROOT, SuffixAutomaton, build_automaton
from girolake.llm.documents import with_struct_fields
from girolake.llm.words import iter_text_blocks

UNDETERMINED = "und"

# The model is shipped to every executor and takes about 40 bytes per byte of reference text.
MAX_LANGUAGES = 1_000
MAX_TOTAL_REFERENCE_BYTES = 4_000_000

# Parsing is vectorized over lanes of this many bytes; each lane starts a new phrase.
LANE_BYTES = 256

_BLOCK_BYTES = 8 << 20
_PADDING = b"\xff"  # This byte never occurs in valid UTF-8.

# Phrase counts overstate the evidence, so a difference of this many bits maps to odds of e to 1.
_BITS_PER_LOG_ODDS = 8

# Assumed average phrase length, in bytes, for text in an unknown language.
_UNKNOWN_PHRASE_BYTES = 1.5

_SAMPLING_HASH = "xxhash64(doc_id, text)"
_HAS_LETTER = f"text RLIKE {literal(r'\p{L}')}"


@dataclass(frozen=True)
class LanguageModel:
    """A language label with the suffix automaton and byte length of its reference text."""

    name: str
    automaton: SuffixAutomaton
    reference_bytes: int


def train_language_models(
    docs: DataFrame, reference_bytes: int = 100_000, sample_size: int = 500
) -> list[LanguageModel]:
    """Train one model per ``lang``, most frequent first, ignoring rows without a label or a letter.

    About ``sample_size`` documents per language are sampled by hash. Their distinct passages are
    concatenated in hash order into a reference text of at most ``reference_bytes``, or less if all
    references together would exceed ``MAX_TOTAL_REFERENCE_BYTES``.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(
        f"lang IS NOT NULL AND {_HAS_LETTER}"
    )
    count_exprs = columns(
        rows="count(*)", documents=f"approx_count_distinct({_SAMPLING_HASH})"
    )
    ranked_languages = (
        labelled.groupBy("lang")
        .agg(*count_exprs)
        .orderBy(F.desc("rows"), "lang")
        .drop("rows")
    )
    doc_counts = dict(ranked_languages.take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not doc_counts:
        return []
    max_bytes = min(reference_bytes, MAX_TOTAL_REFERENCE_BYTES // len(doc_counts))

    def train_model(passages: pa.Table) -> pa.Table:
        words = " ".join(passages.sort_by("place")["passage"].to_pylist()).split()
        reference = f" {' '.join(words)} ".encode()[:max_bytes]
        automaton = build_automaton([reference])
        arrays = {name: [values] for name, values in vars(automaton).items()}
        return pa.table(
            {"lang": passages["lang"][:1], "bytes": [len(reference)], **arrays}
        )

    fields = list(SuffixAutomaton.__annotations__)
    schema = ", ".join(
        ["lang string", "bytes long", *(f"{field} array<int>" for field in fields)]
    )
    passages = _sample_passages(labelled, doc_counts, sample_size).filter(
        f"place <= {max_bytes}"
    )
    model_table = passages.groupBy("lang").applyInArrow(train_model, schema).toArrow()

    def deserialize_model(name: str) -> LanguageModel:
        row = model_table["lang"].index(name).as_py()
        automaton = SuffixAutomaton(
            *(np.array(model_table[field][row].values) for field in fields)
        )
        return LanguageModel(name, automaton, model_table["bytes"][row].as_py())

    return [deserialize_model(name) for name in doc_counts]


def identify_language(docs: DataFrame, models: Sequence[LanguageModel]) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on each row's full text.

    The score compares the predicted language with the others and with an unknown-language baseline,
    so it is low for ambiguous text and unknown scripts. Ties go to the earlier model. If a text is
    null or has no letters, or there are no models, the result is ``und`` with score 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(texts, _BLOCK_BYTES)
        return pa.concat_arrays([_predict_languages(block, models) for block in blocks])

    return with_struct_fields(
        docs, predict_batch(F.expr(f"if({_HAS_LETTER}, {_normalize_text('text')}, '')"))
    )


def filter_by_language_score(
    docs: DataFrame, models: Sequence[LanguageModel], min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language is identified with at least ``min_score``, unchanged.

    If there are no models, only rows without any letters are dropped.
    """
    if not models:
        return docs.filter(_HAS_LETTER)
    scored = identify_language(docs.select(F.struct("*").alias("row"), "text"), models)
    return scored.filter(
        f"lang_pred != '{UNDETERMINED}' AND score >= {min_score}D"
    ).select("row.*")


def count_phrases(
    texts: list[bytes], automata: Sequence[SuffixAutomaton]
) -> np.ndarray:
    """Return a matrix of phrase counts with a row per automaton and a column per text."""
    lane_counts = np.array([-(-len(text) // LANE_BYTES) for text in texts])
    padded = b"".join(text + _PADDING * (-len(text) % LANE_BYTES) for text in texts)
    transposed = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.tobytes()
    text_indices = np.repeat(np.arange(len(texts)), lane_counts)

    counts = np.zeros((len(automata), len(texts)))
    for row, automaton in enumerate(automata):
        byte_to_col, table = _build_transition_table(automaton)
        entries, phrases_per_lane = np.zeros((2, len(text_indices)), np.int32)
        for symbols in np.frombuffer(
            transposed.translate(byte_to_col), np.uint8
        ).reshape(LANE_BYTES, -1):
            entries = table.take((entries >> 1) + symbols)
            phrases_per_lane += entries & 1
        counts[row] = np.bincount(text_indices, phrases_per_lane, len(texts))
    return counts


def _build_transition_table(automaton: SuffixAutomaton) -> tuple[bytes, np.ndarray]:
    """Build a byte-to-column mapping and a flattened transition table with a row per state.

    An entry is twice the offset of the next state's row, plus 1 if the byte starts a phrase: when
    a state has no transition, parsing restarts from the root. Only one table exists at a time.
    """
    alphabet = np.unique(automaton.symbols)
    unknown_col, padding_col, num_cols = range(len(alphabet), len(alphabet) + 3)
    byte_to_col = np.full(256, unknown_col, np.uint8)
    byte_to_col[alphabet] = np.arange(len(alphabet))
    byte_to_col[ord(_PADDING)] = padding_col

    states = np.repeat(np.arange(len(automaton.depth)), np.diff(automaton.first_move))
    col_indices = byte_to_col[automaton.symbols]
    entries = automaton.targets * (2 * num_cols)
    root_row = np.ones(num_cols, np.int32)
    root_row[col_indices[states == ROOT]] += entries[states == ROOT]
    root_row[padding_col] = 0

    table = np.tile(root_row, (len(automaton.depth), 1))
    table[states, col_indices] = entries
    table[ROOT] = root_row
    return byte_to_col.tobytes(), table.ravel()


def _predict_languages(
    texts: list[bytes], models: Sequence[LanguageModel]
) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    lengths = np.array([len(text) for text in texts])
    if models:
        pointer_bits = np.log2([model.reference_bytes for model in models])
        phrase_counts = count_phrases(texts, [model.automaton for model in models])
        cost_bits = phrase_counts * pointer_bits[:, None]
        best_indices = cost_bits.argmin(axis=0)
        unknown_bits = lengths / _UNKNOWN_PHRASE_BYTES * pointer_bits[best_indices]
        logits = -np.vstack([cost_bits, unknown_bits]) / _BITS_PER_LOG_ODDS
        odds = np.exp(logits - logits.max(axis=0))
        labels = np.where(
            lengths > 0, [models[index].name for index in best_indices], labels
        )
        scores = np.where(lengths > 0, odds[:-1].max(axis=0) / odds.sum(axis=0), scores)
    return pa.StructArray.from_arrays(
        [pa.array(labels), pa.array(scores)], ["lang_pred", "score"]
    )


def _sample_passages(
    labelled: DataFrame, doc_counts: dict[str, int], sample_size: int
) -> DataFrame:
    doc_count = f"map({', '.join(f'{literal(name)}, {count}L' for name, count in doc_counts.items())})[lang]"
    sample = labelled.filter(f"pmod({_SAMPLING_HASH}, {doc_count}) < {sample_size}")
    chunks = f"regexp_extract_all(text, {literal(r'.{1,200}\S{0,50}')}, 0)"
    row_number = (
        "row_number() OVER (PARTITION BY lang ORDER BY xxhash64(passage), passage)"
    )
    return (
        sample.selectExpr("lang", f"explode({chunks}) AS piece")
        .select(*columns("lang", passage=_normalize_text("piece")))
        .distinct()
        .selectExpr("*", f"{row_number} AS place")
    )


def _normalize_text(text: str) -> str:
    """Return SQL for the lowercased words of a text, with one space before, between and after them."""
    separator_pattern = literal(r"[^a-z\p{L}\p{M}]{2,}|[^ a-z\p{L}\p{M}]")
    return f"regexp_replace(concat(' ', lower({text}), ' '), {separator_pattern}, ' ')"
