"""Test helpers to tokenize text directly and reconstruct token IDs from packed sequences."""

import os
from collections import defaultdict

from tokenizers import Tokenizer

from lobbygraph.llm import queries


def tokenizer_file(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def ids_of(
    texts: list[str | None], filename: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(filename))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def restore_token_ids(sequences) -> dict[int, list[int]]:
    chunks_by_doc = defaultdict(list)
    for sequence in sequences:
        for piece in sequence.pieces:
            chunks_by_doc[piece.doc_id].append(
                (
                    piece.start,
                    sequence.input_ids[piece.offset : piece.offset + piece.length],
                )
            )
    return {
        doc_id: [token for _, ids in sorted(chunks) for token in ids]
        for doc_id, chunks in chunks_by_doc.items()
    }
