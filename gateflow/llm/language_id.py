"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of three neighbouring
characters binds (multiplies) their letter vectors, permuted by position. A text's profile
bundles (adds) the vectors of all its trigrams; a language's prototype bundles those of
its training texts. A text gets the language whose prototype has the largest cosine with
its profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.llm.working import remembered

#: Length of the hypervectors.
DIMENSIONS = 512
#: Letter classes: a to z have their own, others share the rest; 0 is any other character.
CLASSES = 64
#: Characters whose trigrams are counted together; bounds a worker's memory.
BLOCK_CHARACTERS = 1 << 18
#: Written for texts without a letter.
UNDETERMINED = "und"


def letter_classes() -> np.ndarray:
    """The class of every code point, upper case as lower case."""
    classes = np.zeros(0x110000, np.int32)
    for code in range(len(classes)):
        if chr(code).isalpha():
            letter = chr(code).lower()[0]
            plain = ord(letter) - ord("a")
            classes[code] = 1 + plain if 0 <= plain < 26 else 27 + ord(letter) % (CLASSES - 27)
    return classes


@cache
def letter_vectors() -> np.ndarray:
    """A fixed random vector for every class."""
    signs = np.random.default_rng(20_011).integers(0, 2, (CLASSES, DIMENSIONS))
    return (2 * signs - 1).astype(np.float32)


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """Bind the permuted letter vectors of each trigram."""
    letters = letter_vectors()
    return (np.roll(letters, 2, axis=1)[trigrams // CLASSES ** 2]
            * np.roll(letters, 1, axis=1)[trigrams // CLASSES % CLASSES]
            * letters[trigrams % CLASSES])


def profiles(texts: list[str]) -> np.ndarray:
    """The bundled trigram vectors of each text; zeros where it has no letter."""
    joined = "  " + "  ".join(texts) + "  "
    codes = remembered(letter_classes)[np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")]
    trigrams = (codes[:-2] * CLASSES + codes[1:-1]) * CLASSES + codes[2:]
    lengths = np.array([len(text) + 2 for text in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    met = np.zeros(CLASSES ** 3, bool)
    met[trigrams] = True
    met[0] = False
    kinds = np.flatnonzero(met)
    column = np.full(CLASSES ** 3, len(kinds))
    column[kinds] = np.arange(len(kinds))
    width = len(kinds) + 1
    counts = np.bincount(owner * width + column[trigrams[:len(owner)]],
                         minlength=len(texts) * width).reshape(len(texts), width)
    return counts[:, :-1].astype(np.float32) @ trigram_vectors(kinds)


def blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of bounded total length."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1]) + 200
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def learn_prototypes(docs: DataFrame, lang_col: str = "lang",
                     text_col: str = "text") -> dict[str, np.ndarray]:
    """One prototype per language from all labelled texts.

    Rows with a null language or text are passed over. Each task bundles its texts to one
    vector per language, and Spark adds these up; only one vector per language reaches
    the caller.
    """
    def bundle(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            at = 0
            langs = batch["lang"].to_numpy()
            for block in blocks(batch["text"]):
                found = profiles(block)
                own = langs[at:at + len(block)]
                at += len(block)
                for lang in set(own):
                    total = found[own == lang].sum(axis=0, dtype=np.float64)
                    sums[lang] = sums.get(lang, 0) + total
        yield pd.DataFrame({"lang": list(sums), "bundle": [s.tolist() for s in sums.values()]})

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sums = (
        labelled.mapInPandas(bundle, "lang string, bundle array<double>")
        .select("lang", F.posexplode("bundle").alias("at", "part"))
        .groupBy("lang", "at").agg(F.sum("part").alias("part"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "part"))).alias("all"))
        .select("lang", "all.part").collect()
    )
    return {row.lang: np.array(row.part) for row in sorted(sums) if any(row.part)}


def identify(text: Column | str, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang`` and ``score`` (that language's cosine, at least 0) for each text.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if
    there are no prototypes. Equal cosines go to the language that sorts first.
    """
    langs = sorted(prototypes)
    unit = np.array([prototypes[lang] / np.linalg.norm(prototypes[lang]) for lang in langs])

    @F.pandas_udf("lang string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, scores = [], []
            for block in blocks(batch):
                if not langs:
                    found += [UNDETERMINED] * len(block)
                    scores += [0.0] * len(block)
                    continue
                bundles = profiles(block).astype(np.float64)
                size = np.linalg.norm(bundles, axis=1)
                cosines = bundles @ unit.T / np.maximum(size, 1e-9)[:, None]
                choice = cosines.argmax(axis=1)
                found += [langs[k] if s else UNDETERMINED for k, s in zip(choice, size)]
                scores += np.where(size > 0, cosines.max(axis=1).clip(0, 1), 0).tolist()
            yield pd.DataFrame({"lang": found, "score": scores})

    # Spark may repeat what it takes for deterministic, in a filter on the result for one
    return best.asNondeterministic()(text)
