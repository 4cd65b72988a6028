"""The two-state random field against all taggings of short sequences."""

from __future__ import annotations

from itertools import product

import numpy as np

from badgeflow.llm.toxicity import expected_moves, fit_chain, marginals


def by_enumeration(scores, moves):
    """Chances of state 1 and expected moves of one sequence, from every tagging."""
    total, ones, steps = 0.0, np.zeros(len(scores)), np.zeros((2, 2))
    for tags in product((0, 1), repeat=len(scores)):
        weight = np.exp(np.dot(scores, tags) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
        total += weight
        ones += weight * np.array(tags)
        for a, b in zip(tags, tags[1:]):
            steps[a, b] += weight
    return ones / total, steps / total


def test_marginals_and_moves_equal_enumeration():
    rng = np.random.default_rng(3)
    lengths = np.array([6, 1, 4, 2, 5])
    scores, moves = rng.normal(0, 2, (6, 5)), rng.normal(0, 1, (2, 2))
    single = [by_enumeration(scores[:n, k], moves) for k, n in enumerate(lengths)]
    found = marginals(scores, lengths, moves)
    for k, n in enumerate(lengths):
        np.testing.assert_allclose(found[:n, k], single[k][0])
        assert not found[n:, k].any()
    np.testing.assert_allclose(expected_moves(scores, lengths, moves), sum(steps for _, steps in single))


def test_fitted_moves_tell_runs_from_single_tokens():
    """Made-up tags come in runs, so an unclear word among toxic ones is toxic, and clean among clean ones."""
    runs = [(["bad", "odd", "bad", "fine", "odd", "fine"], [1, 1, 1, 0, 0, 0]), (["fine", "odd", "fine", "bad", "odd", "bad"], [0, 0, 0, 1, 1, 1])] * 20
    chain = fit_chain(runs)
    score = lambda words: marginals(chain.scores(words)[:, None], np.array([len(words)]), chain.moves)[:, 0]
    assert score(["bad", "odd", "bad"])[1] > 0.5 > score(["fine", "odd", "fine"])[1]
    assert fit_chain([(["one"], [1])]).moves.shape == (2, 2)
