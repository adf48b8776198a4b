"""Narrowest blocked networks against the standard library's own arithmetic."""

import ipaddress

from logsentry.operators.networks import narrowest_networks

# Made-up addresses and networks.
NETWORKS = [("10.1.2.3", 32), ("10.1.2.9", 28), ("10.1.2.200", 24), ("10.1.2.200", 24), ("10.1.9.9", 16), ("200.0.0.1", 1),
            ("10.1.2.3 ", 32), ("10.01.2.4", 32), (None, 8), ("9.9.9.9", 33), ("9.9.9.9", None)]
ADDRESSES = ["10.1.2.3", "10.1.2.4", "10.1.2.16", "10.1.3.1", "10.2.0.0", "128.0.0.0", "127.255.255.255", "255.255.255.255",
             "10.1.2.3\n", " 10.1.2.3", "10.1.2", "10.1.2.256", "١٠.1.2.3", "", None, "10.1.2.3"]


def _expected(networks):
    blocked = []
    for ip, prefix in networks:
        try:
            blocked.append(ipaddress.ip_network(f"{ip}/{prefix}", strict=False))
        except ValueError:
            pass
    for number, address in enumerate(ADDRESSES):
        try:
            inside = [n for n in blocked if ipaddress.ip_address(address) in n]
        except ValueError:
            continue
        if inside:
            yield number, address, str(max(inside, key=lambda n: n.prefixlen))


def test_longest_prefix_wins(spark):
    rows = spark.createDataFrame(list(enumerate(ADDRESSES)), "id bigint, dst_ip string")
    for networks in (NETWORKS, [*NETWORKS, ("1.2.3.4", 0)], NETWORKS[6:]):
        blocked = spark.createDataFrame(networks, "ip string, prefix int")
        assert sorted(tuple(r) for r in narrowest_networks(rows, blocked, "dst_ip").collect()) == sorted(_expected(networks))
