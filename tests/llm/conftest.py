from hypothesis import settings

# Disable deadlines: a test's first example includes import time, so its timing is misleading.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
