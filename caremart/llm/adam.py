"""Adam optimizer (Kingma and Ba, 2015) for the small neural models."""

import numpy as np

Weights = dict[str, np.ndarray]

_BETA1 = 0.9
_BETA2 = 0.99


class Adam:
    """Optimizer that updates ``weights`` in place, after clipping gradients to a global norm of ``max_norm``."""

    def __init__(self, weights: Weights, max_norm: float = 1.0):
        self.weights, self.max_norm = weights, max_norm
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step using the loss gradients."""
        self._steps += 1
        global_norm = (
            sum(float(np.vdot(gradient, gradient)) for gradient in gradients.values())
            ** 0.5
        )
        learning_rate *= (1 - _BETA2**self._steps) ** 0.5 / (1 - _BETA1**self._steps)
        for name, gradient in gradients.items():
            gradient = gradient * (self.max_norm / max(global_norm, self.max_norm))
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - _BETA1) * (gradient - first_moment)
            second_moment += (1 - _BETA2) * (gradient * gradient - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
