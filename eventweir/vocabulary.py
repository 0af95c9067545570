"""App event names and the player state, funnel and session definitions used by the jobs."""

SIGN_IN = "sign_in"
SIGN_OUT = "sign_out"
TRACK_START = "track_start"
TRACK_PAUSE = "track_pause"
TRACK_STOP = "track_stop"
TRACK_SKIP = "track_skip"
TRACK_LIKE = "track_like"
PLAYLIST_ADD = "playlist_add"

IDLE = "idle"

# Player state after each event. Each of these events ends any play in progress.
PLAYER_STATES = {
    TRACK_START: "playing",
    TRACK_PAUSE: "paused",
    TRACK_STOP: IDLE,
    TRACK_SKIP: IDLE,
    SIGN_OUT: IDLE,
}

FUNNEL = (SIGN_IN, TRACK_START, TRACK_LIKE, PLAYLIST_ADD)

# Maximum gap (inclusive) between a user's consecutive events within one session.
SESSION_GAP_SECONDS = 30 * 60
