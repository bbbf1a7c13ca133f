"""Log-bilinear language model trained with noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The context embeddings are projected by position-specific matrices and summed into a predicted
embedding. The logit of a unit (an output class) is the dot product of its output embedding with
that prediction, plus its bias.

Tokens that map to the same unit can still differ as context: each may have its own input
embedding, learned as an offset from its unit's embedding.
"""

from typing import NamedTuple

import numpy as np

from quintal.llm.arrays import offsets_to_row_indices

NOISE_SAMPLES = 32
_MINIBATCH_SIZE = 2048
_SCORING_BATCH_SIZE = 512
_LEARNING_RATE = 0.1


class Parameters(NamedTuple):
    """Model weights. ``inputs`` has rows for units, start-of-sequence padding, then tokens."""

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def initial(
        cls,
        noise_probs: np.ndarray,
        num_tokens: int,
        context_size: int,
        embedding_dim: int,
        seed: int,
    ) -> "Parameters":
        """Initialize a model that predicts the noise distribution regardless of context."""
        rng = np.random.default_rng(seed)
        unit_embeddings = rng.normal(0, 0.1, (len(noise_probs) + 1, embedding_dim))
        params = (
            np.vstack([unit_embeddings, np.zeros((num_tokens, embedding_dim))]),
            np.tile(np.eye(embedding_dim), (context_size, 1)),
            np.zeros((len(noise_probs), embedding_dim)),
            np.log(noise_probs),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def flat(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.concatenate([param.ravel() for param in self])

    def with_values(self, vector: np.ndarray) -> "Parameters":
        """Unflatten a vector into new parameters with the same shapes as these."""
        chunks = np.split(
            vector.astype(np.float32), np.cumsum([param.size for param in self])
        )
        return Parameters(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )

    def histories(self, input_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's context: the preceding input IDs in the same text, nearest first."""
        bos_id = len(self.outputs)
        context_size = len(self.positions) // self.inputs.shape[1]
        token_positions = (
            np.arange(len(input_ids)) - offsets[offsets_to_row_indices(offsets)]
        )
        return np.column_stack(
            [
                np.where(token_positions >= lag, np.roll(input_ids, lag), bos_id)
                for lag in range(1, context_size + 1)
            ]
        )

    def with_offsets_applied(self, token_units: np.ndarray) -> "Parameters":
        """Return a model for scoring, with each token's offset added to its unit's embedding."""
        inputs = self.inputs.copy()
        inputs[len(self.outputs) + 1 :] += inputs[token_units]
        return self._replace(inputs=inputs)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, using a softmax over all units."""
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            logits = self.outputs @ (self.embed(contexts[batch]) @ self.positions).T
            logits += self.biases[:, None]
            logits -= logits.max(axis=0)
            target_logits = logits[targets[batch], np.arange(logits.shape[1])]
            log_probs[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def embed(self, contexts: np.ndarray) -> np.ndarray:
        """Look up and concatenate the input embeddings of each context."""
        return self.inputs.take(contexts, axis=0).reshape(len(contexts), -1)


def contrastive_gradient(
    model: Parameters,
    contexts: np.ndarray,
    targets: np.ndarray,
    noise_ids: np.ndarray,
    noise_probs: np.ndarray,
) -> Parameters:
    """Compute the gradient of the summed NCE loss for ``targets`` against sampled ``noise_ids``."""
    context_emb = model.embed(contexts)
    predicted = context_emb @ model.positions
    nce_biases = model.biases - np.log(len(noise_ids) * noise_probs).astype(
        model.biases.dtype
    )
    target_emb = model.outputs.take(targets, axis=0)
    noise_emb = model.outputs[noise_ids]
    target_error = (
        _sigmoid(np.einsum("ij,ij->i", predicted, target_emb) + nce_biases[targets])[
            :, None
        ]
        - 1
    )
    noise_error = _sigmoid(predicted @ noise_emb.T + nce_biases[noise_ids])

    prediction_grad = target_error * target_emb + noise_error @ noise_emb
    input_grad = (prediction_grad @ model.positions.T).reshape(contexts.size, -1)
    output_grad = np.vstack([target_error * predicted, noise_error.T @ predicted])
    bias_grad = np.append(target_error, noise_error.sum(axis=0))
    output_ids = np.append(targets, noise_ids)
    return Parameters(
        _segment_sum(contexts.ravel(), input_grad, len(model.inputs)),
        context_emb.T @ prediction_grad,
        _segment_sum(output_ids, output_grad, len(model.outputs)),
        np.bincount(output_ids, bias_grad, len(model.biases)),
    )


class AdaGradTrainer:
    """AdaGrad trainer over shuffled minibatches, with noise samples shared within each minibatch.

    ``squares`` holds the accumulated squared gradients, with the same shapes as the model.
    ``token_units`` maps each token that has an input embedding to its unit. Updates are sparse: a
    step only touches the tokens in its minibatch, so its cost is independent of vocabulary size.
    """

    def __init__(
        self,
        model: Parameters,
        squares: Parameters,
        noise_probs: np.ndarray,
        token_units: np.ndarray,
        seed: list[int],
    ):
        self.model = model.with_values(model.flat())
        self.squares = model.with_values(squares.flat())
        self.examples = 0
        self._noise = noise_probs
        self._shared_rows = np.arange(len(noise_probs) + 1)
        self._unit_rows = np.append(self._shared_rows, token_units)
        self._random = np.random.default_rng(seed)

    def learn(
        self, input_ids: np.ndarray, targets: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Train for one pass over the input IDs and target units; ``offsets`` delimits the texts."""
        order = self._random.permutation(len(targets))
        noise_probs = self._noise
        contexts = self.model.histories(input_ids, offsets).take(order, axis=0)
        targets = targets[order]
        starts = range(0, len(targets), _MINIBATCH_SIZE)
        noise_samples = self._random.choice(
            len(noise_probs), (len(starts), NOISE_SAMPLES), p=noise_probs
        )
        for start, noise_ids in zip(starts, noise_samples):
            batch = slice(start, start + _MINIBATCH_SIZE)
            rows, grads = self._gradient(contexts[batch], targets[batch], noise_ids)
            update_indices = rows, ..., ..., ...
            for param, accumulator, grad, idx in zip(
                self.model, self.squares, grads, update_indices
            ):
                grad = grad.astype(np.float32) / _MINIBATCH_SIZE
                accumulator[idx] = sum_squares = accumulator[idx] + grad * grad
                param[idx] -= _LEARNING_RATE * grad / np.sqrt(sum_squares + 1e-5)
        self.examples += len(targets)

    def _gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise_ids: np.ndarray
    ) -> tuple[np.ndarray, Parameters]:
        """Return the input rows a minibatch can update and its gradient restricted to those rows."""
        rows, local_contexts = np.unique(contexts, return_inverse=True)
        unit_rows = self._unit_rows[rows]
        token_start = rows.searchsorted(len(self._shared_rows))
        inputs = self.model.inputs.take(unit_rows, axis=0)
        inputs[token_start:] += self.model.inputs.take(rows[token_start:], axis=0)
        batch_model = self.model._replace(inputs=inputs)
        grads = contrastive_gradient(
            batch_model, local_contexts, targets, noise_ids, self._noise
        )
        unit_grad = _segment_sum(unit_rows, grads.inputs, len(self._shared_rows))
        input_grad = np.vstack([unit_grad, grads.inputs[token_start:]])
        return np.append(self._shared_rows, rows[token_start:]), grads._replace(
            inputs=input_grad
        )


def _segment_sum(
    segment_ids: np.ndarray, values: np.ndarray, num_segments: int
) -> np.ndarray:
    columns = np.asarray(values.T, np.float64, order="C")
    return np.column_stack(
        [np.bincount(segment_ids, column, num_segments) for column in columns]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
