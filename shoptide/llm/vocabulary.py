"""Read the vocabulary and merge rules of a public SentencePiece model."""

import os
from dataclasses import dataclass
from pathlib import Path

from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class MergeRules:
    """BPE merge rules: scores keyed by piece (with plain spaces), and whether to prepend a space to each text."""

    scores: dict[str, float]
    leading_space: bool = True


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def read_pieces(model_path: str) -> list[str]:
    """Return the model's ``NORMAL`` pieces, with space markers replaced by spaces."""
    return list(_scores(_read_model_proto(model_path)))


def read_merge_rules(model_path: str) -> MergeRules:
    """Read a BPE model's merge rules. Raise ``ValueError`` unless the model is plain BPE with byte fallback."""
    model = _read_model_proto(model_path)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    incompatibilities = {
        "is no byte-pair model": trainer.model_type != TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites characters": normalizer.precompiled_charsmap,
        "removes white space": normalizer.remove_extra_whitespaces,
        "does not mark spaces before words": trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "has user-defined or unused pieces": any(
            p.type in (p.USER_DEFINED, p.UNUSED) for p in model.pieces
        ),
    }
    if errors := [message for message, applies in incompatibilities.items() if applies]:
        raise ValueError(f"{model_path} can't be compiled: it {' and '.join(errors)}")
    return MergeRules(_scores(model), normalizer.add_dummy_prefix)


def _read_model_proto(model_path: str) -> ModelProto:
    return ModelProto.FromString(Path(model_path).read_bytes())


def _scores(model: ModelProto) -> dict[str, float]:
    return {
        piece.piece.replace(SPACE_MARK, " "): piece.score
        for piece in model.pieces
        if piece.type == piece.NORMAL
    }
