"""Column names and keys shared by all tables.

A *volume* is one scan of one radar. It has *sweeps* (antenna rotations), a sweep has *rays*
(azimuths) and a ray has *gates* (range bins). A *point* is a gate of a volume's lowest
reflectivity sweep that passes the rainfall filters. A *cell* is a quarter-degree grid square.
"""

VOLUME_KEY = ["site_id", "volume_time"]
SWEEP_KEY = [*VOLUME_KEY, "sweep_number"]
RAY_KEY = [*SWEEP_KEY, "ray_idx"]
GATE_KEY = [*RAY_KEY, "gate_idx"]
POINT_KEY = [*VOLUME_KEY, "ray_idx", "gate_idx"]
CELL_KEY = ["cell_y", "cell_x"]

DBZ = "reflectivity_dbz"
RATE = "rainfall_rate_mm_hr"
CATEGORY = "rainfall_intensity_category"

# Reflectivity is the only radar moment that measures rain; velocity is "V", spectrum width is "W".
REFLECTIVITY_MOMENT = "dBZ"
VELOCITY_MOMENT = "V"
