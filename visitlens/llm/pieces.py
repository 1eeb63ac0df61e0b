"""The piece table of a public SentencePiece vocabulary file."""

from __future__ import annotations

import os
from dataclasses import dataclass

import sentencepiece

SPACE = "▁"  # stands for a blank inside pieces


@dataclass(frozen=True)
class PieceTable:
    """Ordinary pieces as (id, piece, score), ids of the 256 byte pieces (or none), and the unknown id."""

    rows: list[tuple[int, str, float]]
    byte_ids: list[int]
    unknown_id: int


def default_model() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(model: str) -> PieceTable:
    """Read the table; its size is that of the vocabulary, some ten thousand rows."""
    table = sentencepiece.SentencePieceProcessor(model_file=model)
    rows, byte_ids = [], []
    for i in range(table.get_piece_size()):
        if table.is_byte(i):
            byte_ids.append(i)
        elif not (table.is_control(i) or table.is_unknown(i) or table.is_unused(i)):
            rows.append((i, table.id_to_piece(i), table.get_score(i)))
    return PieceTable(rows, byte_ids, table.unk_id())
