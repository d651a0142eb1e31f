"""Multilayer perceptrons with ReLU activations, trained by model averaging (McDonald et al., 2010).

In each pass, every random shard of the data updates the current weights with Adam (Kingma and Ba,
2015), and the results are averaged. This costs one Spark job per few hundred gradient steps.
Every epoch uses all rows, and training stops when the loss on the full training set plateaus.
Slot weights get sparse updates: each step changes only the slots active in its mini-batch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np

from ganttry.common.workspace import cached
from ganttry.models.sparse import SparseRows
from ganttry.models.training import (
    ArrayModel,
    Blocks,
    TrainingSet,
    outputs_to_predictions,
    exclude_absent_classes,
    warn_if_not_converged,
)

BATCH_ROWS = 100
STEPS_PER_PASS = 150
LEARNING_RATE = 1e-3
WEIGHT_DECAY = 1e-3
TOLERANCE = 0.01


@dataclass(frozen=True)
class Network(ArrayModel):
    """An MLP with the given layer `sizes`, and its weights and biases flattened into `parameters`.

    It trained for `epochs` epochs on `trained_rows` rows; `converged` is true if it met tolerance.
    """

    sizes: np.ndarray
    parameters: np.ndarray
    is_classifier: bool
    trained_rows: int = 0
    epochs: int = 0
    converged: bool = False

    def evaluate(self, features: SparseRows | np.ndarray) -> np.ndarray:
        return outputs_to_predictions(
            self.activations(features)[-1], self.is_classifier
        )

    def slot_weights(self, num_slots: int) -> np.ndarray:
        return self.layers[0][:num_slots]

    def on_slot_sums(self, num_slots: int) -> Network:
        num_inputs, units, *remaining_sizes = self.sizes
        parameters = np.append(np.eye(units), self.parameters[num_slots * units :])
        sizes = np.array([num_inputs - num_slots + units, units, *remaining_sizes])
        return replace(self, sizes=sizes, parameters=parameters)

    @cached_property
    def layers(self) -> list[np.ndarray]:
        """Views of `parameters`: one matrix per layer, with its bias as the last row."""
        shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(self.sizes)]
        parts = np.split(
            self.parameters, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def activations(self, features: SparseRows | np.ndarray) -> list[np.ndarray]:
        """Run the forward pass and return each layer's input, followed by the linear outputs."""
        *hidden_layers, output_layer = self.layers
        layer_inputs = [features]
        for layer in hidden_layers:
            layer_inputs.append(
                np.maximum(layer_inputs[-1] @ layer[:-1] + layer[-1], 0)
            )
        return [*layer_inputs, layer_inputs[-1] @ output_layer[:-1] + output_layer[-1]]

    def loss(
        self, outputs: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return summed cross-entropy or half squared error, and its gradient w.r.t. `outputs`."""
        if not self.is_classifier:
            return ((outputs - targets) ** 2).sum() / 2, outputs - targets
        shifted = outputs - outputs.max(axis=1, keepdims=True)
        log_probs = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
        return -(targets * log_probs).sum(), np.exp(log_probs) - targets

    def gradient(
        self, features: SparseRows | np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean loss with respect to `parameters`."""
        features = SparseRows.of(features)
        active_slots, active_grad, dense_grad = self.sparse_gradient(features, targets)
        slot_grad = np.zeros((features.slots, self.sizes[1]))
        slot_grad[active_slots] = active_grad
        return np.append(slot_grad, dense_grad)

    def sparse_gradient(
        self, features: SparseRows, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active slots, their weight gradients, and the non-slot parameter gradients."""
        _, *layer_inputs, outputs = self.activations(features)
        delta = self.loss(outputs, targets)[1] / len(features)
        grads = []
        for layer, layer_input in zip(reversed(self.layers), reversed(layer_inputs)):
            grads = [(layer_input.T @ delta).ravel(), delta.sum(axis=0), *grads]
            delta = (delta @ layer[:-1].T) * (layer_input > 0)
        active_slots, one_hot = features.used_slots()
        grads = [(features.values.T @ delta).ravel(), delta.sum(axis=0), *grads]
        return active_slots, one_hot.T @ delta, np.concatenate(grads)


def fit_network(
    data: TrainingSet,
    hidden: Sequence[int],
    max_epochs: int,
    tolerance: float = TOLERANCE,
    seed: int = 0,
) -> Network:
    """Train a network with the given `hidden` layer sizes for at most `max_epochs` epochs.

    Training stops early when a pass's relative improvement in training loss is below `tolerance`.
    """
    summary, scaler = data.summary, _Scaler.of(data)
    num_shards = math.ceil(math.sqrt(summary.rows) / 16)
    epochs_per_pass = math.ceil(
        STEPS_PER_PASS / math.ceil(summary.rows / num_shards / BATCH_ROWS)
    )
    network = _init_network(
        [data.width, *hidden, len(summary.target_mean)], data.classes > 0, seed
    )
    best = network
    best_loss = math.inf
    scaled = data.shuffled(num_shards).mapped(scaler.apply)
    with cached(scaled.rows):
        while True:
            # Each pass reports the loss of its starting weights, so the final pass only evaluates.
            epochs = min(epochs_per_pass, max_epochs - network.epochs)
            total = scaled.total(
                partial(_train_shard, network, epochs), len(network.parameters)
            )
            loss, num_rows = total[0], int(total[1])
            converged = loss >= best_loss * (1 - tolerance)
            if loss < best_loss:
                best, best_loss = network, loss
            if converged or not epochs:
                break
            network = replace(
                network, parameters=total[2:] / num_rows, epochs=network.epochs + epochs
            )
    warn_if_not_converged(converged, f"{network.epochs} epochs")
    best = replace(best, trained_rows=num_rows, converged=converged)
    scaler.fold_into(best)
    best.layers[-1][-1] = exclude_absent_classes(best.layers[-1][-1], data)
    return best


@dataclass(frozen=True)
class _Scaler:
    """Centres the features, caps their variance at 1, and standardises a numeric label.

    One-hot slots are left unchanged to preserve sparsity.
    """

    centre: np.ndarray
    spread: np.ndarray
    offset: float = 0.0
    unit: float = 1.0

    @classmethod
    def of(cls, data: TrainingSet) -> _Scaler:
        summary = data.summary
        scale = np.sqrt(np.maximum(summary.feature_variance, 1))
        feature_stats = summary.feature_mean[data.slots :], scale[data.slots :]
        if data.classes:
            return cls(*feature_stats)
        return cls(
            *feature_stats,
            summary.target_mean[0],
            math.sqrt(summary.target_variance[0]),
        )

    def apply(self, blocks: Blocks) -> Blocks:
        for x, y in blocks:
            scaled = x.with_values((x.values - self.centre) / self.spread)
            yield scaled, (y - self.offset) / (self.unit or 1)

    def fold_into(self, network: Network) -> None:
        """Fold the scaling into the first and last layers in place, so they use unscaled values."""
        first_layer = network.layers[0][-len(self.centre) - 1 :]
        last_layer = network.layers[-1]
        first_layer[:-1] /= self.spread[:, None]
        first_layer[-1] -= self.centre @ first_layer[:-1]
        last_layer *= self.unit
        last_layer[-1] += self.offset


def _init_network(sizes: list[int], is_classifier: bool, seed: int) -> Network:
    """Create a Glorot-initialised network. Narrow layers get a large bias to avoid dead ReLUs."""
    rng, parts = np.random.default_rng(seed), []
    for fan_in, fan_out in pairwise(sizes):
        bound = math.sqrt(6 / (fan_in + fan_out))
        parts += [
            rng.uniform(-bound, bound, fan_in * fan_out),
            np.full(fan_out, min(6 / fan_out, 2)),
        ]
    network = Network(np.array(sizes), np.concatenate(parts), is_classifier)
    network.layers[-1][-1] -= network.activations(np.zeros((1, sizes[0])))[-1][0]
    return network


def _train_shard(start: Network, epochs: int, blocks: Blocks) -> np.ndarray | int:
    """Train on one shard and return [loss of `start`, row count n, n * trained parameters]."""
    state = np.zeros((3, len(start.parameters)), np.float32)
    state[0] = start.parameters
    network = replace(start, parameters=state[0])
    units = start.sizes[1]
    rng = np.random.default_rng(start.epochs)
    loss = 0.0
    n = 0
    step = 0
    for x, y in blocks:
        loss += start.loss(start.activations(x)[-1], y)[0]
        x, y, n = (
            x.with_values(x.values.astype(np.float32)),
            y.astype(np.float32),
            n + len(x),
        )
        slot_state, dense_state = np.split(state, [x.slots * units], axis=1)
        slot_state = slot_state.reshape(3, x.slots, units)
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for offset in range(0, len(order), BATCH_ROWS):
                batch = order[offset : offset + BATCH_ROWS]
                step = step + 1
                active_slots, active_grad, dense_grad = network.sparse_gradient(
                    x[batch], y[batch]
                )
                _adam_step(dense_state, dense_grad, step)
                slot_state[:, active_slots] = _adam_step(
                    slot_state[:, active_slots], active_grad, step
                )
    return np.concatenate([[loss, n], n * state[0].astype(np.float64)]) if n else 0


def _adam_step(state: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    """Update `state` (parameters, first moment, second moment) in place and return it."""
    parameters, first_moment, second_moment = state
    # The offset keeps the moments of inactive weights out of the slow subnormal range.
    gradient = gradient + 1e-15
    gradient += WEIGHT_DECAY * parameters
    first_moment += 0.1 * (gradient - first_moment)
    second_moment += 0.001 * (gradient**2 - second_moment)
    step_size = LEARNING_RATE * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
    parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return state
