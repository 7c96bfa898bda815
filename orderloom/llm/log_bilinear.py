"""A log-bilinear language model (Mnih and Hinton, 2007) over integer unit ids.

The embeddings of the preceding units are multiplied by position-specific matrices and summed to
give a predicted vector. A unit's logit is its bias plus the dot product of that vector with its
output embedding. Training uses noise-contrastive estimation (NCE; Mnih and Teh, 2012), which needs
logits for only a few units; scoring uses the full softmax.
"""

from dataclasses import dataclass

import numpy as np

_TOKENS_PER_NOISE_DRAW = 64
_GROUPS_PER_STEP = 32
_SCORE_BATCH_SIZE = 256


@dataclass
class LogBilinear:
    """Model parameters. The last input embedding pads positions before the start of a text."""

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, context_size: int, dimensions: int
    ) -> "LogBilinear":
        """Initialise a model that predicts the given unigram distribution in every context."""
        n_units = len(unigram)
        inputs = np.random.default_rng(0).normal(
            0, dimensions**-0.5, (n_units + 1, dimensions)
        )
        positions = np.tile(np.eye(dimensions), (context_size, 1)) / context_size
        params = (inputs, positions, np.zeros((n_units, dimensions)), np.log(unigram))
        return cls(*(param.astype(np.float32) for param in params))

    @property
    def parts(self) -> list[np.ndarray]:
        """All parameter arrays."""
        return [self.inputs, self.positions, self.outputs, self.biases]

    def flat(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.concatenate([param.ravel() for param in self.parts])

    def with_values(self, flat: np.ndarray) -> "LogBilinear":
        """Return a new model of the same shape, with parameters taken from a ``flat`` vector."""
        values = np.split(
            flat.astype(np.float32), np.cumsum([param.size for param in self.parts])
        )
        return LogBilinear(
            *(new.reshape(old.shape) for new, old in zip(values, self.parts))
        )

    def contexts(self, units: np.ndarray, token_positions: np.ndarray) -> np.ndarray:
        """Build context windows for concatenated texts, given each unit's position in its text."""
        lags = np.arange(1, len(self.positions) // self.inputs.shape[1] + 1)
        preceding = np.column_stack([np.roll(units, lag) for lag in lags])
        return np.where(token_positions[:, None] >= lags, preceding, len(self.outputs))

    def log_probabilities(self, contexts: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return the natural log of each unit's normalised probability given its context."""
        ones = np.ones(len(self.biases), np.float32)
        # Convert to base 2 and append rows that add the bias and subtract the target logit, so
        # one matrix product gives the exponents of the inverse probability.
        outputs = np.vstack([self.outputs.T, self.biases, -ones]) / np.float32(
            np.log(2)
        )
        result = np.empty(len(units))
        for start in range(0, len(units), _SCORE_BATCH_SIZE):
            rows = slice(start, start + _SCORE_BATCH_SIZE)
            predicted = self._context_vectors(contexts[rows]) @ self.positions
            target_logits = np.einsum(
                "td,td->t", predicted, self.outputs.take(units[rows], axis=0)
            )
            target_logits += self.biases[units[rows]]
            augmented = np.column_stack(
                [predicted, np.ones_like(target_logits), target_logits]
            )
            exponents = augmented @ outputs
            with np.errstate(over="ignore", invalid="ignore"):
                bits = np.log2(np.exp2(exponents, out=exponents) @ ones)
            if not np.isfinite(bits).all():
                bits = np.logaddexp2.reduce(augmented @ outputs, axis=1)
            result[rows] = -np.log(2) * bits
        return result

    def contrastive_gradients(
        self,
        contexts: np.ndarray,
        units: np.ndarray,
        noise: np.ndarray,
        log_noise: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the gradient of the NCE log likelihood for each array in ``parts``.

        Tokens are split into equal-sized groups, one per row of ``noise``, and each group uses
        that row as its negative samples. ``log_noise`` is the log of each unit's expected count
        per row.
        """
        dimensions = self.inputs.shape[1]
        context_vectors = self._context_vectors(contexts)
        predicted = context_vectors @ self.positions
        grouped = predicted.reshape(len(noise), -1, dimensions)
        true_vectors, noise_vectors = (
            self.outputs.take(x, axis=0) for x in (units, noise)
        )
        offsets = self.biases - log_noise

        grad_pos = _sigmoid(
            -np.einsum("td,td->t", predicted, true_vectors) - offsets[units]
        )
        grad_neg = -_sigmoid(
            grouped @ noise_vectors.swapaxes(1, 2) + offsets[noise][:, None]
        )
        grad_predicted = grad_pos[:, None] * true_vectors + (
            grad_neg @ noise_vectors
        ).reshape(-1, dimensions)
        grad_noise = (grad_neg.swapaxes(1, 2) @ grouped).reshape(-1, dimensions)
        output_ids = np.concatenate([units, noise.ravel()])
        return [
            _scatter_add(
                contexts.ravel(), grad_predicted @ self.positions.T, self.inputs.shape
            ),
            context_vectors.T @ grad_predicted,
            _scatter_add(
                output_ids,
                np.vstack([grad_pos[:, None] * predicted, grad_noise]),
                self.outputs.shape,
            ),
            np.bincount(
                output_ids, np.append(grad_pos, grad_neg.sum(axis=1)), len(self.biases)
            ),
        ]

    def _context_vectors(self, contexts: np.ndarray) -> np.ndarray:
        return self.inputs.take(contexts, axis=0).reshape(len(contexts), -1)


class ContrastiveTrainer:
    """Trains a copy of a model with AdaGrad, sampling noise from the unigram distribution."""

    def __init__(
        self,
        model: LogBilinear,
        unigram: np.ndarray,
        noise_units: int,
        learning_rate: float,
    ):
        self.model = model.with_values(model.flat())
        self.tokens_seen = 0
        self._unigram = unigram
        self._noise_units = noise_units
        self._rate = learning_rate
        self._log_noise = np.log(noise_units * unigram).astype(np.float32)
        self._squares = [np.ones(param.shape) for param in model.parts]

    def learn(self, contexts: np.ndarray, units: np.ndarray) -> None:
        """Train for one pass over the shuffled tokens, repeating a few to pad the last group."""
        rng = np.random.default_rng([self.tokens_seen, int(units.sum())])
        padded_size = len(units) + -len(units) % _TOKENS_PER_NOISE_DRAW
        order = np.resize(rng.permutation(len(units)), padded_size)
        groups = order.reshape(-1, _TOKENS_PER_NOISE_DRAW)
        draws = rng.multinomial(len(groups) * self._noise_units, self._unigram)
        noise = rng.permutation(np.arange(len(draws)).repeat(draws)).reshape(
            len(groups), -1
        )
        for start in range(0, len(groups), _GROUPS_PER_STEP):
            batch = slice(start, start + _GROUPS_PER_STEP)
            indices = groups[batch].ravel()
            gradients = self.model.contrastive_gradients(
                contexts.take(indices, axis=0),
                units.take(indices),
                noise[batch],
                self._log_noise,
            )
            for param, sum_squares, gradient in zip(
                self.model.parts, self._squares, gradients
            ):
                sum_squares += gradient**2
                param += self._rate * gradient / np.sqrt(sum_squares)
        self.tokens_seen += len(units)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(
    indices: np.ndarray, rows: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Sum ``rows`` into a zero matrix of the given shape at the given row ``indices``."""
    flat_indices = indices[:, None] * shape[1] + np.arange(shape[1])
    return np.bincount(flat_indices.ravel(), rows.ravel(), shape[0] * shape[1]).reshape(
        shape
    )
