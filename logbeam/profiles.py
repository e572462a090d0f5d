"""Rule presets for the two log layouts.

The basic profile serves six-column logs whose time arrives as text; the
extended profile serves nine-column logs with typed time, country and bytes.
The two classify some rows differently on purpose (endpoint rule, label case,
slow threshold), so every rule that differs lives here rather than in code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    name: str
    # Status category labels, in ladder order: < 300, < 400, < 500, the rest.
    success: str
    redirect: str
    client_error: str
    server_error: str
    # "contains": API when the path contains the marker anywhere;
    # "prefix": API when the path starts with it.
    api_match: str
    api_marker: str = "/api/"
    # Prefix that makes an endpoint ADMIN; None disables the class.
    admin_prefix: str | None = None
    api_label: str = "API"
    admin_label: str = "ADMIN"
    web_label: str = "WEB"
    # Case-sensitive marker in the user agent that flags a bot.
    bot_marker: str = "Bot"
    # Performance classes (extended): < fast_below FAST, < normal_below NORMAL, else SLOW.
    fast_below: int = 500
    normal_below: int = 2000

    @property
    def status_labels(self) -> tuple[str, str, str, str]:
        return (self.success, self.redirect, self.client_error, self.server_error)


BASIC = Profile(
    name="basic",
    success="success",
    redirect="redirect",
    client_error="client_error",
    server_error="server_error",
    api_match="contains",
)

EXTENDED = Profile(
    name="extended",
    success="SUCCESS",
    redirect="REDIRECT",
    client_error="CLIENT_ERROR",
    server_error="SERVER_ERROR",
    api_match="prefix",
    admin_prefix="/admin",
)
