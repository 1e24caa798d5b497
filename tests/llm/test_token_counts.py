import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendwise.llm.bpe import ByteLevelEncoder, WordEncoder, read_tokenizer
from lendwise.llm.token_counts import TOKENIZER, count_tokens, token_count

from .rows import documents, invented, odd_texts

#: Made-up texts that strain a splitter: special strings, mixed spaces, words without end.
HARD = [
    "end <|endoftext|> begin<|endoftext|>", "a  b   c \n\n d\t e", "it's we'll I'd", "\x1c\x85  x", "x" * 9000,
    "漢字" * 3000, " " * 5000, "ab  " * 2000, "<|endoftext|>" * 900, "é è " * 2500, "İstanbul ΣΑΣ ſt ǅ",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(TOKENIZER))


def test_spliced_counts_equal_the_library(library):
    encoder = ByteLevelEncoder(read_tokenizer(TOKENIZER))
    for text in [*HARD, *(text or "" for _, text in odd_texts()), invented(5, 4000).replace("river", "\nriver  ")]:
        whole = len(library.encode(text, add_special_tokens=False).ids)
        for chunk, overlap in ((1 << 16, 1 << 10), (1000, 100), (257, 16), (64, 4)):
            if len(text) < 40_000 or chunk > 1000:
                assert count_tokens(text, encoder, chunk, overlap) == whole, (text[:30], chunk)


def test_counts_as_a_column(spark, library):
    rows = documents(spark, odd_texts())
    for text, count in rows.select("text", token_count(F.col("text"), read_tokenizer(TOKENIZER))).collect():
        assert count == len(library.encode(text or "", add_special_tokens=False).ids)


def test_word_encoder_equals_the_library():
    contents = read_tokenizer("word_bpe_49k.json")
    library, encoder = Tokenizer.from_str(contents), WordEncoder(contents, most=50)
    for text in [*HARD, *(text or "" for _, text in odd_texts()), "don't stop.'s ½²3a ªº"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), text[:30]
