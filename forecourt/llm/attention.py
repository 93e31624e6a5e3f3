"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

    h = tanh(E x)                                  embedding of each instance in a bag
    a = softmax(w . (tanh(V h) * sigmoid(U h)))    attention weights over the instances
    p = sigmoid(c . sum(a h))                      bag probability from the pooled embedding

Labels are at the bag level. Bags are passed as a matrix with one row per instance and an array of bag sizes.
Every bag must have at least one instance.
"""

from typing import NamedTuple

import numpy as np

from forecourt.llm.supervision import sigmoid
from forecourt.llm.words import segment_ids, places

EMBEDDING_SIZE = 24
ATTENTION_SIZE = 12
TRAINING_STEPS = 800
BAGS_PER_BATCH = 96
LEARNING_RATE = 0.02
WEIGHT_DECAY = 2e-4

Parameters = dict[str, np.ndarray]


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance and the last two are per bag."""

    codes: np.ndarray
    values: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def init_parameters(input_size: int, rng: np.random.Generator) -> Parameters:
    """Initialize the parameters with a zeroed head, so every bag starts at probability 0.5."""
    shapes = {
        "encoder": (input_size, EMBEDDING_SIZE),
        "value": (EMBEDDING_SIZE, ATTENTION_SIZE),
        "gate": (EMBEDDING_SIZE, ATTENTION_SIZE),
        "query": (ATTENTION_SIZE,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {
        "encoder_bias": np.zeros(EMBEDDING_SIZE),
        "head": np.zeros(EMBEDDING_SIZE),
        "head_bias": np.zeros(1),
    }


def forward(
    params: Parameters, instances: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass on a batch of bags."""
    offsets = np.cumsum(bag_sizes) - bag_sizes
    bag_ids = segment_ids(bag_sizes)
    embeddings = np.tanh(instances @ params["encoder"] + params["encoder_bias"])
    values = np.tanh(embeddings @ params["value"])
    gates = sigmoid(embeddings @ params["gate"])
    scores = (values * gates) @ params["query"]
    attention = np.exp(scores - np.maximum.reduceat(scores, offsets)[bag_ids])
    attention /= np.add.reduceat(attention, offsets)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * embeddings, offsets)
    return Activations(
        embeddings,
        values,
        gates,
        attention,
        pooled,
        pooled @ params["head"] + params["head_bias"],
    )


def compute_gradients(
    params: Parameters, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute the gradient of the mean bag-level log loss with respect to each parameter."""
    embeddings, values, gates, attention, pooled, logits = forward(
        params, instances, bag_sizes
    )
    bag_ids = segment_ids(bag_sizes)
    d_logit = (sigmoid(logits) - labels) / len(labels)
    d_score = (
        d_logit[bag_ids] * attention * ((embeddings - pooled[bag_ids]) @ params["head"])
    )
    d_gated = np.outer(d_score, params["query"])
    d_value = d_gated * gates * (1 - values**2)
    d_gate = d_gated * values * gates * (1 - gates)
    d_embedding = (
        np.outer(d_logit[bag_ids] * attention, params["head"])
        + d_value @ params["value"].T
        + d_gate @ params["gate"].T
    )
    d_preactivation = d_embedding * (1 - embeddings**2)
    return {
        "encoder": instances.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(axis=0),
        "value": embeddings.T @ d_value,
        "gate": embeddings.T @ d_gate,
        "query": d_score @ (values * gates),
        "head": d_logit @ pooled,
        "head_bias": d_logit.sum(keepdims=True),
    }


def train(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    seed: int,
) -> Parameters:
    """Train the network with Adam on mini-batches of bags sampled in proportion to `weights`."""
    rng = np.random.default_rng(seed)
    params = init_parameters(instances.shape[1], rng)
    offsets = np.cumsum(bag_sizes) - bag_sizes
    first_moment = dict.fromkeys(params, 0.0)
    second_moment = dict.fromkeys(params, 0.0)
    for step in range(1, TRAINING_STEPS + 1 if len(bag_sizes) else 0):
        batch = rng.choice(len(bag_sizes), BAGS_PER_BATCH, p=weights / weights.sum())
        row_indices = np.repeat(offsets[batch], bag_sizes[batch]) + places(
            bag_sizes[batch]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(
            params, instances[row_indices], bag_sizes[batch], labels[batch]
        ).items():
            grad += WEIGHT_DECAY * params[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * grad**2
            params[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return params
