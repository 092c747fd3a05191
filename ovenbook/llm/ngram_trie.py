"""A language model kept as a trie of word pairs in compact files, built and read by Spark tasks.

The first level holds every word of the training texts as a rising sequence of hashes; a word's id is
its place there. The second level holds, for each word, the ids of the words that follow it. Rising
pointers mark where a word's followers begin. Followers are stored relative to their context: each
list goes on from the last number of the list before it, so that the whole level is one rising
sequence. Sequences are Elias-Fano coded, and the smoothed probability of each pair is rounded to 16
bits.

Both levels are cut into segments of about equal counts. One task builds each segment from counts
already summed up by the tasks that read the texts, and writes it to the shared folder. Scoring tasks
map the files into memory, so the model can exceed an executor's memory and is shared by its tasks.
"""

from __future__ import annotations

import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ovenbook.llm.elias_fano import EliasFano
from ovenbook.llm.tokens import small_batches
from ovenbook.session import new_work_dir

SMOOTHING = 2000.0
SEGMENT_TOKENS = 1_000_000
STEPS = 2000  # of a rounded log10 probability: 0.0005 each
END = xxh64_intdigest(b" ")  # no word holds white space


@dataclass(frozen=True)
class Model:
    """Where the segments are. ``word_starts`` has the first id of each segment of words and then
    their number; ``pair_starts`` the first context and follower of each segment of pairs, as one key."""

    folder: str
    word_starts: np.ndarray
    pair_starts: np.ndarray
    train_tokens: int
    smoothing: float

    @property
    def words(self) -> int:
        return int(self.word_starts[-1])


def train(texts: DataFrame, text_column: str = "text", smoothing: float = SMOOTHING, segment_tokens: int = SEGMENT_TOKENS) -> Model:
    """Count the words and word pairs of all texts. Each text ends with a token of its own, which is
    also the context of its first word; a null text is empty.

    A pair's probability is ``(count + smoothing * p) / (count of the first + smoothing)``, where ``p``
    is the second word's own add-one probability.
    """
    spark = texts.sparkSession
    folder = new_work_dir(spark, "ngram-trie")
    named = texts.select(F.coalesce(texts[text_column], F.lit("")).alias("text"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counted = "segment int, keys binary, counts binary"

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
        for tokens in map(_Tokens, small_batches(batches)):
            order = np.argsort(tokens.hashes)
            counts = np.bincount(tokens.codes, minlength=len(order))
            yield _dealt(tokens.hashes[order], counts[order], bounds)

    def build_words(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _merged(group)
        _write(f"{folder}/words-{group.segment[0]}", {**_coded("words", EliasFano.code(keys)), "counts": counts})
        ends = np.cumsum(counts)
        marks = [  # where the pairs of these words are cut: a word, and a share of its followers
            (int(i), part / pieces)
            for i in np.flatnonzero(ends // segment_tokens > (ends - counts) // segment_tokens)
            for pieces in [int(counts[i] // segment_tokens) + 1]
            for part in range(pieces)
        ]
        return pd.DataFrame({"segment": [group.segment[0]], "entries": [len(keys)], "tokens": [int(ends[-1])], "marks": [marks]})

    found = named.mapInArrow(count_words, counted).groupBy("segment").applyInPandas(
        build_words, "segment int, entries long, tokens long, marks array<struct<word: long, share: double>>"
    )
    built = {r["segment"]: r for r in found.collect()}  # a row for each segment
    sizes = [built[i]["entries"] if i in built else 0 for i in range(parts)]
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    words = int(starts[-1])
    cuts = {(int(starts[i]) + m["word"]) * words + int(m["share"] * words) for i, r in built.items() for m in r["marks"]}
    model = Model(folder, starts, np.array(sorted(cuts | {0}), np.uint64), sum(r["tokens"] for r in built.values()), smoothing)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(model)
        for tokens in map(_Tokens, small_batches(batches)):
            ids = trie.ids(tokens.hashes)[tokens.codes]
            keys, counts = np.unique(ids[tokens.contexts].astype(np.uint64) * np.uint64(words) + ids.astype(np.uint64), return_counts=True)
            yield _dealt(keys, counts, model.pair_starts)

    def build_pairs(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _merged(group)
        trie = Trie(model)
        context, word = (x.astype(np.int64) for x in np.divmod(keys, np.uint64(words)))
        first = int(context[0])
        begins = np.searchsorted(context, np.arange(first, int(context[-1]) + 2))
        last = np.concatenate([[-1], word[begins[1:] - 1]])  # of the list before; an empty list repeats it
        rises = np.cumsum(np.where(np.diff(begins, prepend=-1) > 0, last + 1, 0))
        log = np.log10((counts + smoothing * trie.own_chance(word)) / (trie.counts(context) + smoothing))
        _write(f"{folder}/pairs-{group.segment[0]}", {
            "first": np.array([first]), "log": np.round(-log * STEPS).astype(np.uint16),
            **_coded("pointers", EliasFano.code(begins)), **_coded("followers", EliasFano.code(rises[context - first] + word)),
        })
        return pd.DataFrame({"segment": [group.segment[0]]})

    named.mapInArrow(count_pairs, counted).groupBy("segment").applyInPandas(build_pairs, "segment int").collect()
    return model


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` and ``score``: the log10 probability of the whole text by single words and by pairs."""
    named = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(model)
        for batch in small_batches(batches):
            tokens = _Tokens(batch)
            ids = trie.ids(tokens.hashes)
            own = np.log10(trie.own_chance(ids))
            pair = np.stack([tokens.codes[tokens.contexts], tokens.codes])
            keys, member = np.unique(pair[0] * len(ids) + pair[1], return_inverse=True)
            logs = trie.log_chance(*(ids[k] for k in np.divmod(keys, len(ids))))[member]
            sums = [np.add.reduceat(x, tokens.starts) for x in ((ids >= 0)[tokens.codes].astype(np.int64), own[tokens.codes], logs)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *map(pa.array, (np.diff(tokens.starts, append=len(tokens.codes)), *sums))], ["id", "n_tokens", "n_known", "base_score", "score"]
            )

    id_type = named.schema["id"].dataType.simpleString()
    scored = named.mapInArrow(score_texts, f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumnRenamed("id", id_column)


class _Tokens:
    """The tokens of a batch of texts: ``codes`` into ``hashes`` (one for each distinct token), where
    each text ``starts``, and the place of each token's context."""

    def __init__(self, batch: pa.RecordBatch):
        words = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.hashes = np.array([*(xxh64_intdigest(w) for w in distinct), END], np.uint64)
        real = np.array([w != "" for w in distinct], bool)[coded.indices.to_numpy()]
        before = np.concatenate([[0], np.cumsum(real)])[words.offsets.to_numpy() - words.offsets[0].as_py()]
        ends = before[1:] + np.arange(batch.num_rows)
        self.codes = np.full(before[-1] + batch.num_rows, len(distinct), np.int64)
        inner = np.ones(len(self.codes), bool)
        inner[ends] = False
        self.codes[inner] = coded.indices.to_numpy()[real]
        self.starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
        self.contexts = np.arange(-1, len(self.codes) - 1)  # the last token, an end, is before the first
        used, self.codes = np.unique(self.codes, return_inverse=True)
        self.hashes = self.hashes[used]


class Trie:
    """The model's segments, mapped into memory when they are first needed."""

    def __init__(self, model: Model):
        self.model = model
        self.open: dict[str, dict] = {}

    def _segment(self, name: str) -> dict:
        if name not in self.open:
            arrays = _read(f"{self.model.folder}/{name}")
            for kind in {n.split(".")[0] for n in arrays if "." in n}:
                arrays[kind] = EliasFano(arrays[f"{kind}.low"], arrays[f"{kind}.high"])
            self.open[name] = arrays
        return self.open[name]

    def _by_segment(self, segment: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for s in np.unique(segment):
            yield int(s), np.flatnonzero(segment == s)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """The id of each word, or -1."""
        parts = len(self.model.word_starts) - 1
        bounds = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
        ids = np.full(len(hashes), -1)
        for s, rows in self._by_segment(np.searchsorted(bounds, hashes, side="right") - 1):
            if self.model.word_starts[s] < self.model.word_starts[s + 1]:
                place, found = self._segment(f"words-{s}")["words"].find(hashes[rows])
                ids[rows] = np.where(found, place + self.model.word_starts[s], -1)
        return ids

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """How often each word occurs in training; 0 for id -1."""
        counts = np.zeros(len(ids), np.int64)
        for s, rows in self._by_segment(np.searchsorted(self.model.word_starts, ids, side="right") - 1):
            if s >= 0:
                counts[rows] = self._segment(f"words-{s}")["counts"][ids[rows] - self.model.word_starts[s]]
        return counts

    def own_chance(self, ids: np.ndarray) -> np.ndarray:
        return (self.counts(ids) + 1) / (self.model.train_tokens + self.model.words + 1)

    def log_chance(self, contexts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The log10 probability of each word after its context."""
        smoothing = self.model.smoothing
        logs = np.log10(smoothing * self.own_chance(ids) / (self.counts(contexts) + smoothing))
        known = np.flatnonzero((contexts >= 0) & (ids >= 0))
        keys = contexts[known].astype(np.uint64) * np.uint64(self.model.words) + ids[known].astype(np.uint64)
        for s, rows in self._by_segment(np.searchsorted(self.model.pair_starts, keys, side="right") - 1):
            at, found = self._followers(f"pairs-{s}", contexts[known[rows]], ids[known[rows]])
            logs[known[rows[found]]] = at
        return logs

    def _followers(self, name: str, contexts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The logs of the pairs that exist, and which do."""
        segment = self._segment(name)
        pointers, followers = segment["pointers"], segment["followers"]
        distinct, member = np.unique(contexts - segment["first"][0], return_inverse=True)
        inside = np.clip(distinct, 0, len(pointers) - 2)
        begin, end = pointers.at(inside).astype(np.int64), pointers.at(inside + 1).astype(np.int64)
        base = np.where(begin > 0, followers.at(np.maximum(begin - 1, 0)).astype(np.int64) + 1, 0)
        place, found = followers.find((base[member] + ids).astype(np.uint64))
        found &= (distinct == inside)[member] & (place < end[member])
        return segment["log"][place[found]] / -float(STEPS), found


def _dealt(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Rising keys and their counts, a row for each segment that has any.

    Keys are stored as differences, byte by byte of equal rank, which the shuffle compresses well.
    """
    rows = []
    cuts = np.append(np.searchsorted(keys, bounds), len(keys))
    for segment in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[segment], cuts[segment + 1])
        steps = np.diff(keys[part], prepend=np.uint64(0))
        rows.append((int(segment), *(x.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes() for x in (steps, counts[part]))))
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int32(), pa.binary(), pa.binary()))], ["segment", "keys", "counts"]
    )


def _merged(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all rows in order, each once, with the sum of its counts."""
    plain = [[np.frombuffer(b, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel() for b in group[c]] for c in ("keys", "counts")]
    keys = np.concatenate([np.cumsum(k, dtype=np.uint64) for k in plain[0]])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(np.concatenate(plain[1])[order].astype(np.int64), first)


def _coded(name: str, sequence: EliasFano) -> dict[str, np.ndarray]:
    return {f"{name}.low": sequence.low, f"{name}.high": sequence.high}


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _write(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write a segment under a name of its own and then move it, so that a task may run twice."""
    files, place = _place(path)
    files.create_dir(place.rpartition("/")[0], recursive=True)
    table = pa.table({
        "name": list(arrays), "type": [a.dtype.str for a in arrays.values()], "shape": [list(a.shape) for a in arrays.values()],
        "data": pa.array([a.tobytes() for a in arrays.values()], pa.large_binary()),
    })
    own = f"{place}-{uuid.uuid4().hex}"
    with files.open_output_stream(own) as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table)
    files.move(own, place)


def _read(path: str) -> dict[str, np.ndarray]:
    """Map a segment into memory; from a store without files it is copied to the task's machine first."""
    files, place = _place(path)
    if isinstance(files, fs.LocalFileSystem):
        mapped = pa.memory_map(place)
    else:
        with tempfile.NamedTemporaryFile() as local, files.open_input_stream(place) as source:
            shutil.copyfileobj(source, local)
            local.flush()
            mapped = pa.memory_map(local.name)  # stays when the file's name goes
    table = pa.ipc.open_file(mapped).read_all()
    data = table["data"].chunk(0)
    ends = np.frombuffer(data.buffers()[1], np.int64)
    return {
        name: np.frombuffer(data.buffers()[2], np.uint8)[ends[i] : ends[i + 1]].view(kind).reshape(shape)
        for i, (name, kind, shape) in enumerate(zip(*(table[c].to_pylist() for c in ("name", "type", "shape")), strict=True))
    }
