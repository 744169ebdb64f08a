import hashlib
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    get_executed_plan,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm.bpe import STABLE_CHARACTERS, Vocabulary
from tillflow.llm.queries import compute_token_digests
from tillflow.llm.tokenizing import (
    build_codec,
    decode_tokens,
    encode_documents,
    find_frequent_words,
)
from tillflow.llm.transducer import Transducer, compile_transducer

EDGE_CASE_TEXTS = [
    "It's DON'T we'll ''s !'s 'tis 2024 ½ x²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof text|>",
    "e\u0301 İstanbul ΟΔΟΣ ẞ ǅ \u212b 한국어 \u1112\u1161 中文。 👩‍👩‍👧 \U00011935\U00011930 \U0001e4d0\ua7cb",
    "plain line\n\u0301 mark first\nΣ\n\nend",
    "a\x1cb\x85c\xa0d\u2028e\u200bf\ufeffg\u180eh",
    "a" * 1001 + " " + "!" * 777 + " " + generate_text(1, 3000).replace(" ", ""),
]


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return Vocabulary.read(tokenizer_file)


def encode_with_reference(tokenizer, text):
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        len(token_ids),
        np.array(token_ids, "<u4").tobytes(),
        tokenizer.decode(token_ids, skip_special_tokens=False),
    )


def encode_with_merges(vocabulary, text):
    return [
        token_id
        for word in vocabulary.words(text)
        for token_id in vocabulary.merge(word)
    ]


def test_sample_matches_reference_tokenizer(spark, sample, sample_dir, library):
    expected = Counter()
    for row in sample["documents"]:
        num_tokens, packed_ids, decoded = encode_with_reference(library, row["text"])
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed_ids, decoded.encode())
        )
        expected[row["doc_id"], num_tokens, *digests] += 1
    assert collect_multiset(compute_token_digests(spark, sample_dir)) == expected


@pytest.mark.parametrize("lexicon_words", [0, 50, 100_000])
def test_edge_case_rows_match_reference_for_any_lexicon_size(
    spark, tokenizer_file, library, lexicon_words
):
    rows = make_edge_case_rows() + [(20, text, "web") for text in EDGE_CASE_TEXTS * 2]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "token_ids", "n_tokens"
    )
    codec = build_codec(documents_df, tokenizer_file, lexicon_words)
    expected = Counter(
        (doc_id, *encode_with_reference(library, text)) for doc_id, text, _ in rows
    )
    single_pass_df = encode_documents(documents_df, codec, with_decoded=True)
    assert (
        collect_multiset(single_pass_df)
        == expected
        == collect_multiset(decode_tokens(encode_documents(documents_df, codec), codec))
    )
    assert "Exchange" not in get_executed_plan(single_pass_df)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "no words"])
def test_encodes_corpus_without_words(spark, tokenizer_file, rows):
    documents_df = create_documents_df(spark, rows)
    encoded_df = encode_documents(
        documents_df, build_codec(documents_df, tokenizer_file), with_decoded=True
    )
    assert encoded_df.collect() == [(1, 0, b"", "")] * len(rows)


def test_unknown_and_null_ids_decode_to_empty_string(spark, tokenizer_file, library):
    token_ids = [320, 60_000, 49_407, 2**32 - 1]
    tokens_df = spark.createDataFrame(
        [(np.array(token_ids, "<u4").tobytes(),), (None,)] * 2, "token_ids binary"
    ).coalesce(1)
    decoded_df = decode_tokens(
        tokens_df, build_codec(create_documents_df(spark, []), tokenizer_file)
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        library.decode(token_ids, skip_special_tokens=False),
        "",
    ] * 2


def test_stable_character_classification_matches_reference(vocabulary, library):
    text = " ".join(
        f"a{char}a 1{char}1 !{char}! '{char} {char}{char}" for char in STABLE_CHARACTERS
    )
    assert (
        encode_with_merges(vocabulary, text)
        == library.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, database=None, max_examples=300)
@given(text=st.text() | st.text("ab's 1!é\n"))
def test_bpe_merges_match_reference_for_arbitrary_text(vocabulary, library, text):
    assert (
        encode_with_merges(vocabulary, text)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_rejects_unsupported_tokenizer_type(tokenizer_file):
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.read(str(Path(tokenizer_file).with_name("byte_bpe_50k.json")))


def test_lexicon_selects_most_frequent_words(spark):
    documents_df = create_documents_df(
        spark, [(1, "B b b a a c c once"), (2, f"{'x' * 49} " * 9)]
    )
    assert find_frequent_words(documents_df, 2).collect() == [("b", 3), ("a", 2)]


def test_memory_mapped_transducer_accepts_exactly_the_compiled_words(tmp_path):
    rng = random.Random(0)
    words = sorted(
        {"".join(rng.choices("abé\x00", k=rng.randint(1, 7))) for _ in range(3000)}
    )
    outputs = {word: rng.choices(range(3), k=rng.randint(1, 4)) for word in words[::2]}
    compile_transducer(outputs).tofile(tmp_path / "lexicon")
    is_known, token_ids = Transducer.mapped(tmp_path / "lexicon").look_up(
        pa.array(words)
    )
    assert is_known.tolist() == [word in outputs for word in words]
    assert [part.tolist() for part in token_ids.parts()] == [
        outputs.get(word, []) for word in words
    ]


def test_transducer_shares_states_for_common_suffixes():
    stems = {"walk": 1, "talk": 2, "jump": 3}
    suffixes = {"ed": 7, "ing": 8, "s": 9}
    outputs = {
        stem + suffix: (stems[stem], suffixes[suffix])
        for stem in stems
        for suffix in suffixes
    }
    # Expected states: start; alk, lk, k; ump, mp, p; suffix branch; d; ng, g; before end-of-word; after end-of-word.
    assert (
        Transducer(compile_transducer(outputs)).state_count()
        == 1 + 3 + 3 + 1 + 1 + 2 + 1 + 1
    )
