"""Incremental secret scanning, with a ledger of the blobs and rule versions already scanned."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
)

from linkscout.llm.corpus import (
    content_hash,
    null_safe_join,
    map_texts,
    first_row_per_key,
)
from linkscout.sources.store import Append, TableStore


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Reports capture ``group`` of each leftmost non-overlapping match if the group has at least
    ``min_length`` characters. With ``whole_match``, the reported span covers the entire match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger, which changes whenever the rule does."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offset of each secret, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus PEM private key headers, JSON web tokens, bearer tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", group=1),
)

_FINDINGS_SCHEMA = "findings array<struct<rule: string, start: bigint, end: bigint>>"


class BlobLedger:
    """Tracks which blobs each rule version has scanned and the spans it found.

    The ledger stores content hashes and offsets, never the secrets themselves. Updates commit
    atomically, so an interrupted run can safely be retried.
    """

    def __init__(self, store: TableStore, rules: Sequence[SecretRule] = RULES):
        if not rules:
            raise ValueError("a ledger needs at least one rule")
        self.store = store
        self.rules = {rule.version: rule for rule in rules}

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Return every row with the content hash of its ``text`` (``blob``) and its ``findings``.

        Each row is one version of one path. Other columns pass through, but existing ``blob`` or
        ``findings`` columns are replaced. Only blob and rule pairs missing from the ledger are
        scanned, and each blob is read once, in full. Findings are (``kind``, ``start``, ``end``),
        sorted by start offset and then by rule order. Null text is treated as empty, duplicate rows
        each get their findings, and empty input returns no rows.
        """
        self.update(file_versions)
        row_struct = struct("*").alias("row")
        hashed_df = file_versions.drop("blob", "findings").select(
            content_hash().alias("blob"), row_struct
        )
        return null_safe_join(hashed_df, self._findings(), "blob").selectExpr(
            "row.*", "blob", "nvl(findings, array()) AS findings"
        )

    def pending(self, file_versions: DataFrame) -> DataFrame:
        """Return each ``blob`` that needs scanning, with its ``text`` and pending ``rules``."""
        blobs_df = first_row_per_key(
            file_versions.select(content_hash().alias("blob"), "text"), ["blob"]
        )
        current_rules = lit(list(self.rules))
        if "scans" not in self.store:
            return blobs_df.withColumn("rules", current_rules)
        scanned_df = (
            self.store.read("scans")
            .groupBy("blob")
            .agg(collect_list("rules").alias("seen"))
        )
        pending_rules = coalesce(
            array_except(current_rules, flatten("seen")), current_rules
        ).alias("rules")
        pending_df = blobs_df.join(scanned_df, "blob", "left").select(
            "blob", "text", pending_rules
        )
        return pending_df.filter("size(rules) > 0")

    def update(self, file_versions: DataFrame) -> None:
        """Scan the pending (blob, rule version) pairs and append the results to the ledger."""
        rules = self.rules

        def find_secrets(text: bytes, rule_versions: list[str]) -> list[tuple]:
            decoded = text.decode(errors="replace")
            return [
                (version, *span)
                for version in rule_versions
                for span in rules[version].spans(decoded)
            ]

        pending_df = self.pending(file_versions).withColumn("due", col("rules"))
        scans_df = map_texts(
            pending_df,
            lambda *columns: [list(map(find_secrets, *columns))],
            _FINDINGS_SCHEMA,
            "due",
        )
        self.store.commit({"scans": Append(scans_df)})

    def _findings(self) -> DataFrame:
        """Return the ``findings`` of the current rules for each ``blob`` that has any."""
        findings_df = self.store.read("scans").select("blob", inline("findings"))
        rule_position = array_position(lit(list(self.rules)), col("rule")).cast("int")
        kind = element_at(
            lit([rule.kind for rule in self.rules.values()]), col("place")
        )
        finding = struct(kind.alias("kind"), "start", "end").alias("finding")
        sorted_findings = sort_array(collect_list(struct("start", "place", finding)))[
            "finding"
        ]
        current_df = findings_df.withColumn("place", rule_position).filter("place > 0")
        return current_df.groupBy("blob").agg(sorted_findings.alias("findings"))
