"""Classification of orders by device and sales channel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, element_at, lit, when

from tallybook.functions.reuse import memoized

# Values of ``device_type``.
IOS_APP = "IOS"
ANDROID_APP = "ANDROID"
IOS_BROWSER = "IOS_BROWSER_MOBILE"
ANDROID_BROWSER = "Android_BROWSER_MOBILE"
DESKTOP = "BROWSER_DESKTOP"
DEVICE_TYPES = (IOS_APP, ANDROID_APP, IOS_BROWSER, ANDROID_BROWSER, DESKTOP)

# Values of ``platform_label``, in the order used to break ties between channels.
PLATFORM_LABELS = ("iOS App", "Android App", "Web", "Mobile Browser")


@memoized
def device_type() -> Column:
    """Classify an order's client. An iPad browser is deliberately reported with the Android browsers."""
    client_platform = col("client_platform")
    client_browser = col("client_browser")
    is_iphone = client_platform.isin("iPhone", "iPhone App")
    is_android = client_platform.isin("Android", "Android App")
    is_ipad = client_platform.contains("iPad")
    app_type = when(is_iphone | is_ipad, IOS_APP).when(is_android, ANDROID_APP)
    browser_type = when(is_iphone, IOS_BROWSER).when(
        is_android | is_ipad, ANDROID_BROWSER
    )
    mobile_type = when(client_browser == "App", app_type).when(
        client_browser.isNotNull(), browser_type
    )
    return coalesce(mobile_type, lit(DESKTOP))


def device_code() -> Column:
    """Encode ``device_type`` as an integer, which is much cheaper to shuffle than the two client string columns."""
    return array_position(lit(list(DEVICE_TYPES)), device_type())


def device_type_from_code(code: Column) -> Column:
    """Decode a ``device_code`` to its ``device_type``. A null code defaults to desktop, as a null client does."""
    return coalesce(element_at(lit(list(DEVICE_TYPES)), code.cast("int")), lit(DESKTOP))


def platform(device: Column) -> Column:
    """Map a device type to Mobile App, Mobile Browser or Web."""
    return when(device.isin(IOS_APP, ANDROID_APP), "Mobile App").otherwise(
        _browser_channel(device)
    )


def platform_label(device: Column) -> Column:
    """Map a device type as ``platform`` does, but with separate labels for the iOS and Android apps."""
    return (
        when(device == IOS_APP, "iOS App")
        .when(device == ANDROID_APP, "Android App")
        .otherwise(_browser_channel(device))
    )


def _browser_channel(device: Column) -> Column:
    return when(device.isin(IOS_BROWSER, ANDROID_BROWSER), "Mobile Browser").otherwise(
        "Web"
    )
