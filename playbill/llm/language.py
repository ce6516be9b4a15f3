"""Language of words and documents in text that may switch between languages.

A linear-chain conditional random field labels every word. Its features are
the word itself (a learned lexicon), its first and last letters (affixes) and
all its character n-grams; learned transitions say how likely neighbouring
words share a language. The forward-backward algorithm gives each word a
probability for each language, and a document takes the language with the
highest mean over its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playbill.llm import crf
from playbill.llm.samples import labelled_sample
from playbill.llm.words import Block, blocks, mix

BUCKETS = 1 << 18
UNKNOWN = "und"
RESULT = "lang string, score double, words map<string,bigint>"

#: A letter, for ``regex`` as for Spark's ``rlike``; digits, fractions and superscripts are none.
LETTER = r"\p{L}"
_LETTER = regex.compile(LETTER)
#: Bytes of a character n-gram.
GRAM = 3
_LETTER_BYTE = np.zeros(256, bool)
_LETTER_BYTE[65:91] = _LETTER_BYTE[97:123] = _LETTER_BYTE[128:] = True


def word_features(block: Block) -> np.ndarray:
    """Feature buckets of every word, slots x words: whole word, two prefixes, two suffixes."""
    s, e = block.starts, block.ends
    ranges = [
        (s, e),
        (s, np.minimum(s + 2, e)),
        (s, np.minimum(s + 4, e)),
        (np.maximum(e - 2, s), e),
        (np.maximum(e - 4, s), e),
    ]
    slots = [(block.hash(a, b) + np.uint64(k * 0x9E3779B1)) for k, (a, b) in enumerate(ranges)]
    return np.stack([(mix(h) % np.uint64(BUCKETS)).astype(np.int32) for h in slots])


def word_grams(block: Block) -> crf.Ragged:
    """Buckets of every run of :data:`GRAM` bytes within each word, A-Z taken as a-z."""
    counts = np.maximum(block.ends - block.starts - GRAM + 1, 0)
    words = np.repeat(np.arange(len(block)), counts)
    at = np.arange(len(words)) + np.repeat(block.starts - np.cumsum(counts) + counts, counts)
    data, value = block.lowered(), np.zeros(len(words), np.uint32)
    for k in range(GRAM):
        value = value << np.uint32(8) | data[at + k]
    value = (value + np.uint32(1)) * np.uint32(2654435761)
    return crf.Ragged((value >> np.uint32(33 - BUCKETS.bit_length())).astype(np.int32), words)


def learn_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 250,
    max_chars: int = 20_000,
) -> crf.ChainModel:
    """Fits the word labeller on about ``per_language`` documents of each language.

    Texts are learned whole; those beyond ``max_chars`` characters only where a language has
    too few shorter ones. Every word of a training document carries the document's language. Rows
    without text or language, and the held-out fold, are never learned from.
    """
    sample = labelled_sample(docs, id_col, text_col, lang_col, per_language, max_chars)
    labels = sorted(set(sample["label"].to_pylist()))
    block = Block(sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string()))
    gold = np.searchsorted(labels, np.array(sample["label"].to_pylist(), dtype=object)) if labels else np.zeros(0)
    gold = gold.astype(np.int64)[block.text_of]
    return crf.fit(word_features(block), gold, block.sentences(), labels, BUCKETS, more=word_grams(block))


def _label(texts: pa.Array, model: crf.ChainModel) -> tuple[list, list, np.ndarray]:
    block, n = Block(texts), len(model.labels)
    sums, words = np.zeros((len(texts), n)), np.zeros((len(texts), n), np.int64)
    if len(block):
        chance = model.marginals(model.scores(word_features(block), word_grams(block)), block.sentences())
        worded = block.count(_LETTER_BYTE) > 0
        likely = chance.argmax(axis=1)
        for k in range(n):
            sums[:, k] = block.per_text(chance[:, k] * worded)
            words[:, k] = block.per_text((likely == k) & worded)
    mean = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-12)
    known = [t is not None and _LETTER.search(t) is not None for t in texts.to_pylist()]
    langs = [model.labels[k] if ok else UNKNOWN for k, ok in zip(mean.argmax(axis=1), known)]
    return langs, np.where(known, mean.max(axis=1), 0.0).tolist(), words * np.array(known)[:, None]


def language_of(docs: DataFrame, text_col: str, model: crf.ChainModel) -> Column:
    """Struct column (lang, score, words): the document's language, its mean
    probability and how many words each language has.

    A null text, or one without any letter, is ``und`` with score 0; so is every
    text when the model was fitted without any labelled document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts: pa.Array) -> pa.Array:
        names = shared.value.labels
        out = [([], [], np.zeros((0, len(names)), np.int64))]
        if names:
            out += [_label(part, shared.value) for part in blocks(texts)]
        else:
            out.append(([UNKNOWN] * len(texts), [0.0] * len(texts), np.zeros((len(texts), 0), np.int64)))
        counts = np.concatenate([c for _, _, c in out])
        places = np.arange(len(texts) + 1, dtype=np.int32) * len(names)
        words = pa.MapArray.from_arrays(
            pa.array(places), pa.array(list(names) * len(texts), pa.string()), pa.array(counts.ravel(), pa.int64())
        )
        langs = pa.array([x for a, _, _ in out for x in a], pa.string())
        scores = pa.array([x for _, b, _ in out for x in b], pa.float64())
        return pa.StructArray.from_arrays([langs, scores, words], ["lang", "score", "words"])

    return F.arrow_udf(label, RESULT).asNondeterministic()(F.col(text_col))
