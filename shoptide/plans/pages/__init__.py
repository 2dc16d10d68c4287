"""Page request analysis from web server logs, with a grace period for late-arriving lines."""
