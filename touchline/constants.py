"""Domain constants shared by every stage."""

# The seven event types the detectors learn, in class-id order 1..7.
KEPT_EVENT_TYPES = ["PASS", "BALL TOUCH", "AERIAL", "TACKLE", "BALL RECOVERY", "FOUL", "TAKEON"]

# Label of a frame that carries no event; it is class 0.
NO_EVENT = "no event"

# Class names by class id: 0 is "no event", then the kept types.
EVENT_CLASSES = [NO_EVENT] + KEPT_EVENT_TYPES

# Event types counted as shots.
SHOT_TYPES = ["GOAL", "SAVED SHOT", "MISSED SHOT", "SHOT ON POST"]

# Hold-out split names, in the order that wins when a match is listed twice.
SPLITS = ["train", "validation", "test"]
UNASSIGNED = "unassigned"

# Tracking pitch size in metres; events use 0-100 on both axes.
PITCH_LENGTH_M = 105.0
PITCH_WIDTH_M = 68.0

# Frame rate assumed when a tracking header gives none.
DEFAULT_FPS = 10.0

# Half-width of the labelling window around an event-bearing frame, seconds.
LABEL_TOLERANCE_SEC = 1.0

# Rows kept by the training-table sampler: one in this many per period.
STRIDE = 5

# Centred rolling windows of the ball step, in rows each side.
SPEED_HALF_WINDOW_SHORT = 5
SPEED_HALF_WINDOW_LONG = 7

# Lag of the ball displacement features, in rows.
DISPLACEMENT_LAG = 5

# The 26 model features, in model order.
FEATURES = [
    "ball_speed_raw",
    "ball_speed_avg_xy",
    "ball_speed_avg_15f",
    "closest_player_team_id",
    "ball_x",
    "ball_y",
    "ball_z",
    "player_count",
    "visible_player_count",
    "closest_player_distance_to_ball",
    "second_closest_player_distance",
    "second_closest_same_team",
    "ball_position_missing",
    "ball_z_missing",
    "ball_speed_missing",
    "closest_player_missing",
    "ball_direction_x_5f",
    "ball_direction_y_5f",
    "ball_distance_5f",
    "ball_acceleration_xy",
    "closest_player_distance_change",
    "closest_player_changed",
    "closest_team_changed",
    "ball_speed_ratio",
    "ball_z_change_5f",
    "distance_gap",
]

# The only text feature; it is coded to numbers before training.
CATEGORICAL_FEATURES = ["closest_player_team_id"]

# Event coordinate columns that must never reach a model table.
EVENT_COORDINATES = ["x", "y", "x_start", "y_start", "x_end", "y_end"]

# Suppression and matching defaults for event-level evaluation.
NMS_THRESHOLD = 0.5
NMS_WINDOW_SEC = 1.0
MATCH_TOLERANCE_SEC = 1.0
CLUSTER_GAP_SEC = 1.0

# Grids tuned on validation: pass detector, then per-class event detector.
PASS_NMS_THRESHOLDS = [0.23, 0.25, 0.26, 0.29]
NMS_WINDOWS_SEC = [1.25, 1.5, 1.75]
CLASS_NMS_THRESHOLDS = [0.05, 0.10, 0.15, 0.20, 0.25, 0.30]

# Frame-level threshold sweep: 0.10 to 0.60 by 0.01.
SWEEP_START = 0.10
SWEEP_STEPS = 51
SWEEP_STEP = 0.01
