import re

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.llm import brute_force
from tests.llm.samples import documents, normalize_rows, make_edge_case_rows
from tillgrid.llm.encoding import resolve_tokenizer_path
from tillgrid.llm.token_counts import WordPieceCounter, count_tokens, read_vocabulary

VOCABULARY_STRATEGY = st.sets(st.text("abc", min_size=1, max_size=5), max_size=25)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abc", max_size=14), max_size=20),
)
def test_automaton_counts_match_greedy_tokenization(prefixes, continuations, words):
    vocabulary = (
        {"a", "##a", "##b"} | prefixes | {f"##{piece}" for piece in continuations}
    )
    counter = WordPieceCounter(vocabulary)
    for word in words:
        assert counter.count(word) == brute_force.count_greedy_subwords(
            word, vocabulary
        )


def test_counts_worst_case_word_without_backtracking():
    counter = WordPieceCounter(["a", "##a", "##" + "a" * 5000 + "b"])
    assert counter.count("a" * 1_000_000) == 1_000_000


def test_counts_match_wordpiece_tokenizer(spark):
    vocabulary = read_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model"))
    piece_to_id = {piece: i for i, piece in enumerate(["[UNK]", *vocabulary])}
    model = WordPiece(piece_to_id, unk_token="[UNK]", max_input_chars_per_word=10_000)
    rows, expected = [
        *make_edge_case_rows(),
        (1, "unspellable 𐎠𐎡 #hash ##double, " + "long" * 200),
    ], []
    for doc_id, text in rows:
        words = re.findall(r"\w+|[^\w\s]", text or "")
        ids = [token.id for word in words for token in model.tokenize(word)]
        expected.append((doc_id, len(words), len(ids), ids.count(0)))
    assert expected[-1][-1] == 1
    assert normalize_rows(
        count_tokens(documents(spark, rows), vocabulary)
    ) == normalize_rows(expected)


def test_reads_vocabulary_from_text_file(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n##a\n")
    vocabulary = read_vocabulary(tmp_path / "vocab.txt")
    counts = count_tokens(documents(spark, [(1, "unable, una")]), vocabulary)
    assert normalize_rows(counts) == [(1, 3, 5, 1)]
    assert count_tokens(documents(spark, []), vocabulary).count() == 0
