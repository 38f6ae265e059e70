"""Per-task tokenizer that normalises text, segments it, and maps the pieces back to source offsets."""

import numpy as np
from sentencepiece import SentencePieceProcessor

from incident_atlas.llm.pieces.model_file import WITHOUT_NORMALISATION, ModelSettings
from incident_atlas.llm.pieces.normalizer import Normalizer


class Tokenizer:
    """Passes pre-normalised text to SentencePiece, so each piece corresponds to a known span of that text."""

    def __init__(self, model: bytes) -> None:
        settings = ModelSettings.of(model)
        self._normalize = Normalizer(settings)
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(
            model_proto=model + WITHOUT_NORMALISATION
        )
        is_byte = self._segmenter.is_byte(list(range(len(settings.pieces))))
        self._piece_bytes = np.where(is_byte, 1, list(map(len, settings.pieces)))

    def encode(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and byte offsets in ``data``: the start of each piece, then the end of the last."""
        text, source_offsets = self._normalize(data)
        ids = self._segmenter.encode_as_numpy(text)
        lengths = self._piece_bytes.take(ids)
        if len(unk_indices := np.flatnonzero(ids == self._segmenter.unk_id())):
            surface_forms = self._segmenter.encode(text, out_type=bytes)
            lengths[unk_indices] = [len(surface_forms[i]) for i in unk_indices]
        return ids, source_offsets.take(np.concatenate([[0], lengths.cumsum()]))

    def decode(self, ids: np.ndarray) -> str:
        return self._decoder.decode(ids) if len(ids) else ""
