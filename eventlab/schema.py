"""Column groups of the event table, defined once.

Feature order matters: position i of the 28-float tensor is feature i.
"""

from __future__ import annotations

# The 28 features in tensor order: lepton, missing energy, four jets
# (pt, eta, phi, b-tag each), then seven invariant masses.
FEATURES: tuple[str, ...] = (
    "lepton_pT", "lepton_eta", "lepton_phi",
    "missing_energy_magnitude", "missing_energy_phi",
    "jet1_pt", "jet1_eta", "jet1_phi", "jet1_b_tag",
    "jet2_pt", "jet2_eta", "jet2_phi", "jet2_b_tag",
    "jet3_pt", "jet3_eta", "jet3_phi", "jet3_b_tag",
    "jet4_pt", "jet4_eta", "jet4_phi", "jet4_b_tag",
    "m_jj", "m_jjj", "m_lv", "m_jlv",
    "m_bb", "m_wbb", "m_wwbb",
)

LABEL = "label"

# Transverse momenta of the four jets; a negative value means "no jet seen".
SENTINEL_COLUMNS: tuple[str, ...] = ("jet1_pt", "jet2_pt", "jet3_pt", "jet4_pt")

# Third and fourth jet columns are often legitimately absent, so the
# missing-value audit leaves them out.
AUDIT_EXEMPT: tuple[str, ...] = (
    "jet3_pt", "jet3_eta", "jet3_phi", "jet3_b_tag",
    "jet4_pt", "jet4_eta", "jet4_phi", "jet4_b_tag",
)

# Headline invariant masses drawn per class.
MASS_FEATURES: tuple[str, ...] = ("m_bb", "m_wwbb", "m_wbb", "m_jj")

# Columns of the short per-split summary.
BRIEF_COLUMNS: tuple[str, ...] = ("label", "lepton_pT", "m_bb", "m_wwbb")

# Names of the two splits in outputs, by the first directory of a shard path.
SPLIT_NAMES: dict[str, str] = {"training": "train", "validation": "validation"}

# Payload marker before the float block, and the size of that block.
PAYLOAD_MARKER = b"\x22\x70"
FLOAT_BLOCK_BYTES = 112
