"""Default settings of the jobs."""

# The moment jobs take as "now" unless given one; jobs never read the clock, so
# reruns over the same tables give the same answers.
DEFAULT_NOW = "2026-07-01 00:00:00"
# Start of the week that ends then.
DEFAULT_WEEK_START = "2026-06-24 00:00:00"

# Systems whose jobs are built; jobs for other systems are left out.
DEFAULT_SYSTEMS = ("x86_64-linux", "aarch64-linux")
