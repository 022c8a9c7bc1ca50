"""Token counts of documents under a unigram vocabulary.

A unigram tokenizer cuts a word into the pieces whose log probabilities add up
to the most. Distinct words go into a trie, and the best score and piece count
of each prefix are computed once, when its node is made; a word's count is read
off its last node.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimspark.llm.frames import documents
from claimspark.llm.words import slices, word_index

# Marks the start of a word in a piece.
WORD_START = "▁"

# Nodes after which a task starts a new trie, which bounds its memory.
MAX_NODES = 400_000

# Prefixes longer than this are not shared between words.
MAX_SHARED = 256

VOCABULARY = "piece_bpe_32k.model"


def ranked_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece file with log probabilities.

    The file of a merge-based vocabulary ranks its pieces but has no
    probabilities, so the piece of rank r gets that of Zipf's law, 1 / (r H).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    ids.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / rank for rank in range(1, len(ids) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(ids, 1)}


class PrefixTrie:
    """Best unigram segmentation of every prefix that has been inserted."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=0)
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.clear()

    def clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.score = [0.0]
        self.tokens = [0]

    def count(self, word: str) -> int:
        """Tokens of the word; a character without a piece takes its UTF-8 bytes."""
        if len(self.score) > MAX_NODES:
            self.clear()
        children, score, tokens, pieces = self.children, self.score, self.tokens, self.pieces
        node, path = 0, [0]
        for end, character in enumerate(word, 1):
            known = children.get((node, character)) if end <= MAX_SHARED else None
            if known is None:
                best, fewest = score[node] + self.unknown, tokens[node] + len(character.encode("utf-8", "surrogatepass"))
                for start in range(max(0, end - self.longest), end):
                    piece = pieces.get(word[start:end])
                    if piece is not None:
                        value, used = score[path[start]] + piece, tokens[path[start]] + 1
                        if value > best or value == best and used < fewest:
                            best, fewest = value, used
                known = len(score)
                score.append(best)
                tokens.append(fewest)
                if end <= MAX_SHARED:
                    children[node, character] = known
            node = known
            path.append(node)
        return tokens[node]


def token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every row, in one pass without a shuffle.

    A NULL or blank text has no words and no tokens. Repeated rows are counted
    each; other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(pieces)
        for batch in slices(batches):
            sizes, numbers, distinct = word_index(batch.column("text"))
            per_word = np.array([trie.count(WORD_START + word) if word else 0 for word in distinct.to_pylist()], np.int64)
            upto = np.concatenate([[0], np.cumsum(per_word[numbers])])
            ends = np.cumsum(sizes)
            tokens = upto[ends] - upto[ends - sizes]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(tokens)], ["doc_id", "n_words", "n_tokens"]
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents; ``vocabulary`` defaults to a file in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_counts(documents(spark, tables_dir), ranked_pieces(path))
