"""A pretrained ONNX sentence embedding model for use with ``model_encoder``.

Requires the optional onnxruntime and tokenizers packages on the executors.
"""

from __future__ import annotations

from functools import partial

import numpy as np

from stowline.functions.encoders import MODEL_BATCH_SIZE, Encoder, model_encoder


def onnx_encoder(model_dir: str) -> Encoder:
    """Create an encoder from ``model.onnx`` and ``tokenizer.json`` in ``model_dir``.

    The directory must be available on every executor.
    """
    return model_encoder(partial(OnnxSentenceModel, model_dir))


class OnnxSentenceModel:
    """A transformer model whose first output contains the token embeddings.

    Each text is embedded by mean pooling over all its tokens. If ``tokenizer.json`` sets a maximum
    length, longer texts are split into windows of that length rather than truncated.
    """

    def __init__(self, folder: str):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(f"{folder}/model.onnx", options)
        self._tokenizer = Tokenizer.from_file(f"{folder}/tokenizer.json")
        self._pad_id = (self._tokenizer.padding or {}).get("pad_id", 0)
        self._tokenizer.no_padding()
        if truncation := self._tokenizer.truncation:
            self._tokenizer.enable_truncation(truncation["max_length"], stride=0)

    def encode(self, texts: list[str]) -> np.ndarray:
        encodings = [self._tokenizer.encode(text) for text in texts]
        windows = [
            window.ids for enc in encodings for window in (enc, *enc.overflowing)
        ]
        window_sums = [
            self._summed_tokens(windows[start : start + MODEL_BATCH_SIZE])
            for start in range(0, len(windows), MODEL_BATCH_SIZE)
        ]
        offsets = np.cumsum([0, *(1 + len(enc.overflowing) for enc in encodings[:-1])])
        n_tokens = np.add.reduceat([len(ids) for ids in windows], offsets)
        return (
            np.add.reduceat(np.vstack(window_sums), offsets)
            / np.maximum(n_tokens, 1)[:, None]
        )

    def _summed_tokens(self, windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        token_ids = np.full(mask.shape, self._pad_id, np.int64)
        token_ids[mask] = [token for ids in windows for token in ids]
        tensors = {
            "input_ids": token_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(token_ids),
        }
        inputs = {spec.name: tensors[spec.name] for spec in self._session.get_inputs()}
        return (self._session.run(None, inputs)[0] * mask[:, :, None]).sum(
            axis=1, dtype=np.float64
        )
