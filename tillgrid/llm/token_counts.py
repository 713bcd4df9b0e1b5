"""Linear-time WordPiece token counting without materializing the tokens.

Greedy longest-match tokenization backtracks after every token, which makes it quadratic. The
automaton of Song et al. (2021) avoids backtracking. When the vocabulary trie has no edge for the
next character, a failure link pops the completed tokens and leads to the node for the remaining
suffix. Only the number of popped tokens is stored, so counting takes one pass with a running sum.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillgrid.llm import corpus
from tillgrid.llm.tasks import Columns, map_texts

CONTINUATION = "##"

_WORD = re.compile(r"\w+|[^\w\s]")
_WORD_START_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_CHUNK_BYTES = 6 << 20
# The trie has two roots: one for word-initial tokens and one for continuation tokens.
_START, _INSIDE = 0, 1


class WordPieceCounter:
    """Token-counting automaton for a vocabulary whose continuation tokens begin with ``##``."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(token) for token in vocabulary}
        self._failures: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)

        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failures[node], self._popped[node] = _INSIDE, 1
                    continue
                fallback = self._failures[parent]
                pop_count = self._popped[parent]
                while fallback is not None and character not in self._edges[fallback]:
                    fallback, pop_count = (
                        self._failures[fallback],
                        pop_count + self._popped[fallback],
                    )
                if fallback is not None:
                    self._failures[node] = self._edges[fallback][character]
                    self._popped[node] = pop_count

    def count(self, word: str) -> int | None:
        """Return the greedy longest-match token count, or None if ``word`` cannot be tokenized."""
        edges = self._edges
        failure_links = self._failures
        pop_counts = self._popped
        node, num_tokens = _START, 0
        for character in word:
            while character not in edges[node]:
                node, num_tokens = failure_links[node], num_tokens + pop_counts[node]
                if node is None:
                    return None
            node = edges[node][character]
        while node > _INSIDE:
            node, num_tokens = failure_links[node], num_tokens + pop_counts[node]
            if node is None:
                return None
        return num_tokens

    def _insert(self, token: str) -> int:
        node = _START
        if token.startswith(CONTINUATION) and token != CONTINUATION:
            node = _INSIDE
            token = token.removeprefix(CONTINUATION)
        for character in token:
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node


def read_vocabulary(path: str | Path) -> list[str]:
    """Read WordPiece tokens from a text file (one per line) or a SentencePiece ``.model``.

    SentencePiece tokens with the word-start marker become word-initial tokens, and the rest become
    continuation tokens. Single characters are added in both forms.
    """
    path = Path(path)
    if path.suffix != ".model":
        return path.read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=str(path))
    tokens = set()
    for token_id in range(model.vocab_size()):
        if (
            model.is_control(token_id)
            or model.is_unknown(token_id)
            or model.is_byte(token_id)
        ):
            continue
        token = model.id_to_piece(token_id)
        stripped_token = token.removeprefix(_WORD_START_MARK)
        if stripped_token != token or len(stripped_token) == 1:
            tokens.add(stripped_token)
        if stripped_token == token or len(stripped_token) == 1:
            tokens.add(CONTINUATION + stripped_token)
    return sorted(tokens - {""})


def count_tokens(docs_df: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    A word is a run of letters, digits and underscores, or any other single non-whitespace
    character. Matching is case-sensitive and there is no maximum word length. A word that cannot be
    tokenized counts as one unknown token. Each distinct whitespace-delimited segment is tokenized
    only once per batch of a few megabytes.

    Null and empty texts have no words. Rows are counted independently, regardless of their IDs.
    Other columns are ignored. Empty input produces empty output.
    """
    broadcast_counter = docs_df.sparkSession.sparkContext.broadcast(
        WordPieceCounter(vocabulary)
    )

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        segments = pc.ascii_split_whitespace(batch["text"])
        encoded = segments.values.dictionary_encode()
        metrics = []
        for segment in encoded.dictionary.to_numpy(zero_copy_only=False):
            token_counts = list(
                map(broadcast_counter.value.count, _WORD.findall(segment))
            )
            num_unknown = token_counts.count(None)
            metrics += (
                len(token_counts),
                sum(filter(None, token_counts)) + num_unknown,
                num_unknown,
            )
        segment_ids = encoded.indices.to_numpy()
        doc_offsets = segments.offsets.to_numpy()
        metric_columns = np.array(metrics, np.int64).reshape(-1, 3).T
        prefix_sums = (
            np.concatenate(([0], np.cumsum(metric[segment_ids])))
            for metric in metric_columns
        )
        yield batch["doc_id"], *(
            np.diff(prefix_sum[doc_offsets]) for prefix_sum in prefix_sums
        )

    texts_df = docs_df.select(
        corpus.doc_id(), F.make_valid_utf8(corpus.text()).alias("text")
    )
    schema = "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint"
    return map_texts(texts_df, count_batch, schema, _CHUNK_BYTES)
