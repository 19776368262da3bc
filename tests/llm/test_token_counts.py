import os
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from laketier.llm.token_counts import ENCODERS, count_tokens, encode_in_chunks
from tests.llm.corpora import make_documents_df, prose
from tests.support import collect_sorted_tuples

# Synthetic fragments that tokenize differently when a chunk boundary falls inside or next to them.
FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|endof",
        "</s>",
        "it's",
        "'ll",
        "'",
        "word",
        "Ünï",
        "é",
        "中文",
        "😀",
    ),
    *(
        " ",
        " ",
        " ",
        "   ",
        "\n",
        " \n\n ",
        "\t",
        "\xa0",
        "12345",
        "...",
        "a" * 90,
        " " * 70,
    ),
]


@pytest.fixture(
    params=["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def tokenizer_file(request) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], request.param)


def load_reference_encoder(path):
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def make_edge_case_texts(count):
    random = Random(1)
    texts = [
        "".join(random.choices(FRAGMENTS, k=random.randrange(120)))
        for _ in range(count)
    ]
    return [*texts, "", "a" * 3_000, " " * 3_000, "ab" * 1_000 + " c d e f g" * 50]


@pytest.mark.parametrize(("chunk", "overlap"), [(7, 1), (60, 8), (300, 100)])
def test_chunked_encoding_matches_full_text_encoding(tokenizer_file, chunk, overlap):
    encoder = ENCODERS[tokenizer_file.suffix](tokenizer_file.read_bytes())
    reference_encoder = load_reference_encoder(tokenizer_file)
    for text in make_edge_case_texts(100):
        token_chunks = encode_in_chunks(encoder, text, chunk, overlap)
        assert [
            token for tokens in token_chunks for token in tokens
        ] == reference_encoder(text)


def test_large_text_is_encoded_in_bounded_chunks(tokenizer_file):
    encoder = ENCODERS[tokenizer_file.suffix](tokenizer_file.read_bytes())
    token_chunks = list(encode_in_chunks(encoder, prose(Random(2), 20_000), 1_000, 100))
    assert max(map(len, token_chunks)) < 1_000


def test_token_counts_match_reference_encoder(spark, tokenizer_file):
    texts = [*make_edge_case_texts(200), None]
    reference_encoder = load_reference_encoder(tokenizer_file)
    token_counts_df = count_tokens(
        make_documents_df(spark, enumerate(texts)), str(tokenizer_file), chunk_chars=900
    )
    expected = [
        (doc_id, len(reference_encoder(text or "")))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(token_counts_df, "doc_id", "n_tokens") == expected
