"""Searches of single texts against plain versions, and time in proportion to length."""

import time

import numpy as np

from civicpanel.llm import secrets_crf
from civicpanel.llm.dom import PageTree
from civicpanel.llm.pieces import PieceVocabulary


def seconds(run, size):
    start = time.process_time()
    run(size)
    return time.process_time() - start


def test_long_runs_take_time_in_proportion():
    for run, size in ((lambda n: list(secrets_crf.token_runs("key" * n)), 20_000),
                      (lambda n: list(secrets_crf.token_runs("token " * n)), 10_000),
                      (lambda n: PageTree("<div>" * n + "text"), 10_000)):
        run(100)
        assert seconds(run, 4 * size) < 12 * max(seconds(run, size), 0.02)


def test_self_closed_graphics_do_not_swallow_the_text():
    page = PageTree('<p>before <svg class="icon"/> after <svg><path d="M0"/>hidden</svg> end</p>')
    assert "".join(text for *_, text in page.pieces).split() == ["before", "after", "end"]


def test_values_after_names_in_one_word():
    def tokens(text):
        return [text[a:b] for run in secrets_crf.token_runs(text) for a, b, _ in run]

    assert tokens("db-password-key: horsebattery") == ["horsebattery"]  # made-up secrets
    assert tokens("keykey keyring=opensesame") == ["keyring=opensesame"]


def test_words_get_the_path_with_the_best_score(model):
    known = PieceVocabulary(model)
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("▁aehilnorstuéß中"), rng.integers(1, 13))) for _ in range(300)]
    found = known.search_words(sorted(set(words)))
    for word in set(words):
        best = [0.0] + [-np.inf] * len(word)  # over every way to cut the word
        for end in range(1, len(word) + 1):
            for start in range(end):
                piece = known.pieces.get(word[start:end])
                score = piece[0] if piece else known.unknown_score if end == start + 1 else -np.inf
                best[end] = max(best[end], best[start] + score)
        ids = np.frombuffer(found[word], dtype=np.int32)
        score, spelled = 0.0, 0
        by_id = {i: s for s, i in known.pieces.values()}
        for i in ids.tolist():
            score, spelled = (score + by_id[i], spelled) if i in by_id else (score, spelled + 1)
        text = b"".join(known.texts[i] for i in ids).decode()
        unknown = sum(c not in known.pieces for c in word)
        assert text == word.replace("▁", " ") and abs(score + unknown * known.unknown_score - best[-1]) < 1e-6
