"""The chain of word states against the sum over all sequences of states."""

from itertools import product

import numpy as np
import pytest

from basketflow.llm import toxicity


def made_up_model():
    rng = np.random.default_rng(4)
    weights = rng.normal(size=(3, 6))
    weights[:, -1] = 0
    number = rng.integers(0, 6, 14)
    return toxicity.ToxicityModel(np.arange(1, 6, dtype=np.uint64), weights, np.array([[1.0, 0.2], [0.7, 0.5]])), number, np.array([0, 0, 1, 8, 8, 14])


def weigh_all(model, number):
    """Every sequence of states of one text, with its weight."""
    for states in product((0, 1), repeat=len(number)):
        total, last = 1.0, 0
        for k, state in enumerate(states):
            total *= model.moves[last, state]
            if state:
                total *= np.exp(model.weights[1, number[k]])
                total *= np.exp(model.weights[0, number[k - 1]]) if k else 1
                total *= np.exp(model.weights[2, number[k + 1]]) if k + 1 < len(number) else 1
            last = state
        yield np.array(states), total


@pytest.mark.parametrize("piece", [1, 3, 64])
def test_chances_equal_the_sum_over_all_states(piece):
    model, number, bounds = made_up_model()
    factors = model.factors(number, bounds)
    chance, _, after = model.marginals(factors, bounds, piece)
    surprise = model.surprise(factors, after, bounds)
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        states, weights = zip(*weigh_all(model, number[a:b]))
        weights = np.array(weights) / sum(weights)
        assert np.allclose(weights @ np.array(states), chance[a:b])
        assert np.isclose(weights[0], np.exp(-surprise[k]))


def test_fitting_makes_the_labels_likelier():
    model, number, bounds = made_up_model()
    label = np.array([-1, 1, -1, 0, 1])

    def log_likelihood():
        factors = model.factors(number, bounds)
        surprise = model.surprise(factors, model.marginals(factors, bounds)[2], bounds)
        return np.log(-np.expm1(-surprise[label > 0])).sum() - surprise[label < 0].sum()

    before = log_likelihood()
    toxicity._fit_chain(model, number, label, bounds, 30, np.array([True, False, False, False, False]))
    assert log_likelihood() > before + 1
    assert not model.weights[:, -1].any() and not model.weights[::2, 0].any()


def test_neighbours_of_marked_words_get_weights():
    hashes = np.array([5, 1, 6, 5, 1, 7, 5, 1, 6, 1], np.uint64)
    bounds = np.array([0, 3, 6, 9, 10])
    row = np.repeat(np.arange(4), np.diff(bounds))
    assert toxicity.company(hashes, row, hashes == 1, bounds, texts=3).tolist() == [5]
    assert toxicity.company(hashes, row, hashes == 1, bounds, texts=2).tolist() == [5, 6]
