"""Access to an S3-compatible object store through Hadoop's S3A connector."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit


@dataclass(frozen=True)
class ObjectStore:
    """Object store connection settings. Settings left as ``None`` fall back to the cluster configuration."""

    endpoint: str | None = None
    region: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)
    use_tls: bool | None = None
    path_style: bool | None = None

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ, **overrides: str | bool
    ) -> ObjectStore:
        """Read the endpoint, region and credentials from the standard AWS variables, then apply ``overrides``."""
        env_settings = {
            "endpoint": environment.get("AWS_ENDPOINT_URL"),
            "region": environment.get("AWS_REGION"),
            "access_key": environment.get("AWS_ACCESS_KEY_ID"),
            "secret_key": environment.get("AWS_SECRET_ACCESS_KEY"),
            "session_token": environment.get("AWS_SESSION_TOKEN"),
        }
        return cls(**{**env_settings, **overrides})

    def options(self, bucket: str) -> dict[str, str]:
        """Return S3A options for one read or write of ``bucket``, keeping credentials out of the shared session."""
        settings = {
            "endpoint": self.endpoint,
            "endpoint.region": self.region,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "session.token": self.session_token,
            "connection.ssl.enabled": self.use_tls,
            "path.style.access": self.path_style,
        }
        return {
            f"fs.s3a.bucket.{bucket}.{name}": (
                str(value).lower() if isinstance(value, bool) else value
            )
            for name, value in settings.items()
            if value is not None
        }


def resolve_uri(uri: str, store: ObjectStore | None) -> tuple[str, dict[str, str]]:
    """Normalize an S3 URI to ``s3a`` and return it with its connection options. Other URIs need no options."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme not in ("s3", "s3a"):
        return uri, {}
    return "s3a" + uri[len(parsed_uri.scheme) :], (
        store.options(parsed_uri.netloc) if store else {}
    )
