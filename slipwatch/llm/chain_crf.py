"""A linear-chain conditional random field (CRF) that labels lines as bad (0) or good (1)."""

from dataclasses import dataclass

import numpy as np

from slipwatch.llm.batches import segment_sums, offsets_to_parent_indices
from slipwatch.llm.line_features import LINE_FEATURES, N_FEATURES, LineFeatures

# The logit used to clamp a known label, and the clipping bound for logits computed from features.
_CERTAIN, _MOST_EVIDENCE = 60.0, 30.0

# Document-level labels overstate agreement between neighbours, so their weights are penalised more.
_NEIGHBOUR_PENALTY = 30.0


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores ``features @ weights + bias`` per good line, plus the ``transitions``."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return each line's marginal probability of being good, given its whole document."""
        logits = np.einsum("lf,f->l", lines.features, self.weights) + self.bias
        clipped_logits = logits.clip(-_MOST_EVIDENCE, _MOST_EVIDENCE)
        return forward_backward(clipped_logits, self.transitions, lines.offsets)[0]


def forward_backward(
    logits: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal P(good) and expected transition counts for a batch of chains."""
    potentials = np.exp(transitions - transitions.max())
    emissions = np.stack([np.ones_like(logits), np.exp(logits)])
    chain = offsets_to_parent_indices(offsets)
    index = np.arange(len(logits))
    n_before = index - offsets[chain]
    n_after = offsets[chain + 1] - 1 - index
    forward = _compute_forward_messages(emissions, potentials, n_before)
    backward = _compute_forward_messages(
        emissions[:, ::-1], potentials.T, n_after[::-1]
    )[:, ::-1]
    state_scores = forward * backward / emissions

    targets = np.flatnonzero(n_before)
    pair_scores = (
        forward[:, None, targets - 1]
        * potentials[:, :, None]
        * backward[None, :, targets]
    )
    return state_scores[1] / state_scores.sum(axis=0), (
        pair_scores / pair_scores.sum(axis=(0, 1))
    ).sum(axis=2)


def fit_chain_crf(
    lines: LineFeatures,
    labels: np.ndarray,
    supervised_share: float = 0.8,
    penalty: float = 1.0,
    steps: int = 60,
) -> ChainCrf:
    """Fit a CRF to document-level labels by maximum likelihood, with an L2 ``penalty``.

    A document's longest lines, up to ``supervised_share`` of its length, inherit its label. The
    rest are marginalised out, so a clean footer in a bad document is not learned as bad. Training
    uses resilient propagation (Rprop): a parameter's step grows while its gradient keeps its sign.
    """
    if not len(lines.lengths):
        return ChainCrf(np.zeros(N_FEATURES), 0.0, np.zeros((2, 2)))
    mean = lines.features.mean(axis=0)
    scale = lines.features.std(axis=0) + 0.01
    design = np.column_stack(
        [(lines.features - mean) / scale, np.ones(len(lines.lengths))]
    )
    is_supervised = _select_longest_lines(lines, supervised_share)
    label_logits = np.where(
        labels[offsets_to_parent_indices(lines.offsets)], _CERTAIN, -_CERTAIN
    )
    penalties = np.full(4 + design.shape[1], penalty * _NEIGHBOUR_PENALTY)
    penalties[4 : 4 + len(LINE_FEATURES)] = penalties[-1] = penalty

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        logits = (design @ parameters[4:]).clip(-_MOST_EVIDENCE, _MOST_EVIDENCE)
        transitions = parameters[:4].reshape(2, 2)
        clamped_logits = np.where(is_supervised, label_logits, logits)
        clamped = forward_backward(clamped_logits, transitions, lines.offsets)
        free = forward_backward(logits, transitions, lines.offsets)
        return (
            np.append(clamped[1] - free[1], (clamped[0] - free[0]) @ design)
            - penalties * parameters
        )

    parameters = np.zeros(4 + design.shape[1])
    step_sizes = np.full_like(parameters, 0.05)
    prev_direction = np.zeros_like(parameters)
    for _ in range(steps):
        direction = np.sign(compute_gradient(parameters))
        sign_changed = direction * prev_direction < 0
        step_sizes = np.minimum(
            step_sizes
            * np.where(sign_changed, 0.5, np.where(prev_direction, 1.2, 1.0)),
            0.5,
        )
        prev_direction = np.where(sign_changed, 0, direction)
        parameters += step_sizes * prev_direction
    weights = parameters[4:-1] / scale
    return ChainCrf(
        weights, float(parameters[-1] - mean @ weights), parameters[:4].reshape(2, 2)
    )


def _compute_forward_messages(
    emissions: np.ndarray, potentials: np.ndarray, n_before: np.ndarray
) -> np.ndarray:
    """Compute scaled forward messages as prefix products of 2 x 2 matrices in log(length) passes."""
    products = np.where(n_before > 0, potentials[:, :, None], 1.0) * emissions
    stride = 1
    while len(targets := np.flatnonzero(n_before >= stride)):
        left = products.take(targets - stride, axis=2)
        right = products.take(targets, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, targets] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products[0] / products[0].sum(axis=0)


def _select_longest_lines(lines: LineFeatures, share: float) -> np.ndarray:
    doc_index = offsets_to_parent_indices(lines.offsets)
    order = np.lexsort((-lines.lengths, doc_index))
    prefix_sums = np.cumsum(lines.lengths[order], dtype=np.int64) - lines.lengths[order]
    doc_prefix_sums = prefix_sums - prefix_sums[lines.offsets[doc_index]]
    is_selected = np.empty(len(order), bool)
    is_selected[order] = (
        doc_prefix_sums < share * segment_sums(lines.lengths, lines.offsets)[doc_index]
    )
    return is_selected
