"""Categorical values used in existing event files and topic messages."""

from __future__ import annotations

from typing import NamedTuple

# Expected values of the categorical columns in security events.
ATTACK_TYPES = (
    "SQL Injection",
    "XSS",
    "Brute Force",
    "DDoS",
    "Phishing",
    "Ransomware",
    "Malware",
    "Port Scanning",
    "Buffer Overflow",
    "Zero-Day",
    "Credential Stuffing",
    "Man-in-the-Middle",
)
SEVERITIES = ("CRÍTICA", "ALTA", "MEDIA", "BAJA", "INFORMATIVA")
EVENT_STATUSES = (
    "Detectado",
    "Bloqueado",
    "Mitigado",
    "Investigando",
    "Resuelto",
    "Falso Positivo",
)
TARGET_SYSTEMS = (
    "Windows Server",
    "Linux",
    "MacOS",
    "IoT Device",
    "Router",
    "Firewall",
    "Proxy",
    "Database",
    "Web Server",
    "VPN Gateway",
)
PROTOCOLS = ("TCP", "UDP", "ICMP", "SSH", "HTTP", "HTTPS", "FTP", "DNS", "SMTP", "RDP")
PORTS = (
    20,
    21,
    22,
    23,
    25,
    53,
    80,
    110,
    143,
    443,
    445,
    3306,
    3389,
    5432,
    5900,
    8080,
    8443,
    9200,
    27017,
    6379,
)

# Expected values of the categorical fields in topic records.
GENDERS = ("female", "male")
PAYMENT_METHODS = ("deposit", "withdrawal", "payment", "invoice")
SALE_STATUSES = ("Completada", "Pendiente", "Cancelada")
TRANSACTION_KINDS = ("Transferencia", "Pago", "Retiro")
LOG_LEVELS = ("INFO", "WARN", "ERROR", "DEBUG", "FATAL")
STATUS_CODES = (200, 201, 400, 401, 403, 404, 500, 502)
ENVIRONMENTS = ("Desarrollo", "Pruebas", "Producción")

# Values that the analytics logic depends on.
CRITICAL = "CRÍTICA"
FALSE_POSITIVE = "Falso Positivo"
PASSWORD_ATTACKS = ("Brute Force", "Credential Stuffing")
COMPLETED = "Completada"
TRANSFER = "Transferencia"
ERROR_LEVELS = ("ERROR", "FATAL")
DENIAL_CODES = (401, 403)

TAX_RATE = 0.16


class SensorSpec(NamedTuple):
    """The unit and valid reading range of a sensor type."""

    unit: str
    low: float
    high: float


# Unit and valid range by sensor type, with a fallback for unknown types.
SENSOR_SPECS = {
    "Temperatura": SensorSpec("°C", -10.0, 45.0),
    "Humedad": SensorSpec("%", 20.0, 95.0),
    "Presión": SensorSpec("hPa", 900.0, 1100.0),
    "Luz": SensorSpec("Lux", 0.0, 1000.0),
    "Movimiento": SensorSpec("Boolean", 0.0, 1.0),
}
UNKNOWN_SENSOR = SensorSpec("", 0.0, 100.0)
