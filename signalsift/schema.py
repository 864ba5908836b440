"""Column names and defaults shared by all jobs."""

LABEL = "label"
KEY = "collision_id"

# The eight measured and ten derived features of a collision, in input file column order.
FEATURES = (
    "lepton_1_pt",
    "lepton_1_eta",
    "lepton_1_phi",
    "lepton_2_pt",
    "lepton_2_eta",
    "lepton_2_phi",
    "missing_energy_magnitude",
    "missing_energy_phi",
    "met_rel",
    "axial_met",
    "m_r",
    "m_tr_2",
    "r",
    "mt2",
    "s_r",
    "m_delta_r",
    "dphi_r_b",
    "cos_theta_r1",
)

# Columns of the raw CSV input.
RAW_COLUMNS = (LABEL, *FEATURES)
RAW_SCHEMA = ", ".join(f"{name} double" for name in RAW_COLUMNS)

COLLISION_SCHEMA = (
    f"collision_id bigint, source_file string, recorded_at timestamp, {RAW_SCHEMA}"
)
PREDICTION_SCHEMA = (
    "run_id string, model string, collision_id bigint, label double, prediction double, "
    "raw_prediction array<double>, probability array<double>"
)
BASELINE_SCORE_SCHEMA = "run_id string, model string, collision_id bigint, label int, probability array<double>"

# Lineage and sample/split assignment columns. These are never used as features.
METADATA_COLUMNS = (
    KEY,
    "source_file",
    "recorded_at",
    "file_name",
    "load_no",
    "place",
    "split",
    "fold",
)

# Composite key of a scored holdout set or a metric record.
RUN_MODEL_KEYS = ("run_id", "model")

SEED = 42
TRAIN_FRACTION = 0.8
